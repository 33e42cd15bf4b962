"""Files of independent Zstandard frames with a seek table at the end.

The table is a skippable frame, so ordinary Zstandard readers see the plain content.
"""

from __future__ import annotations

import struct
from typing import IO

import pyarrow as pa
import zstandard

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")


class FrameWriter:
    """Appends frames to `out`; `close` adds the seek table."""

    def __init__(self, out: IO[bytes], level: int = 3) -> None:
        self.out, self.packer, self.sizes = out, zstandard.ZstdCompressor(level=level), []

    def frame(self, content: bytes) -> int:
        """Write one frame; returns its number."""
        packed = self.packer.compress(content)
        self.out.write(packed)
        self.sizes.append((len(packed), len(content)))
        return len(self.sizes) - 1

    def close(self) -> None:
        table = b"".join(ENTRY.pack(*x) for x in self.sizes) + FOOTER.pack(len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads single frames of a file that can be read at any place."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, end = file, file.size()
        count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("no seek table")
        table = file.read_at(count * ENTRY.size, end - FOOTER.size - count * ENTRY.size)
        self.places, at = [], 0
        for packed, content in ENTRY.iter_unpack(table):
            self.places.append((at, packed, content))
            at += packed

    def __len__(self) -> int:
        return len(self.places)

    def frame(self, number: int) -> bytes:
        at, packed, content = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=content)

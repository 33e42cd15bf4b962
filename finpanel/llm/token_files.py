"""Documents as token ids in grammar-compressed binary files."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from finpanel.llm.pair_grammar import Segment, pack
from finpanel.llm.storage import file_system, new_folder, spread, stored

#: Stands for a null document id in the files.
NO_ID = -(2**63)


#: The pieces that the tokenizer cuts lower-case text into, for the characters below; and line feeds.
PIECE = re.compile(r"\n|'(?:s|t|re|ve|m|ll|d)|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")
#: Words with other characters than Latin, Greek and Cyrillic ones are left to the tokenizer whole.
UNUSUAL = re.compile("[^\n -~\xa0-\u052f\u2010-\u2027\u20ac]|<\\|")


def runs(numbers: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences at these places in a row, and where each of them ends; sequence i is `numbers` from bound i to the next."""
    starts, lengths = bounds[places], np.diff(bounds)[places]
    own = np.cumsum(lengths)
    return numbers[np.repeat(starts - own + lengths, lengths) + np.arange(lengths.sum())], own


class Sequences:
    """Many short sequences of numbers, found again by their place."""

    def __init__(self) -> None:
        self.pool, self.ends = array("q"), array("q", [0])

    def add(self, numbers: Iterable[int]) -> int:
        self.pool.extend(numbers)
        self.ends.append(len(self.pool))
        return len(self.ends) - 2

    def add_all(self, sequences: list[list[int]]) -> range:
        first = len(self.ends) - 1
        self.ends.extend(accumulate(map(len, sequences), initial=self.ends.pop()))
        self.pool.extend(chain.from_iterable(sequences))
        return range(first, first + len(sequences))

    def joined(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return runs(np.array(self.pool), np.array(self.ends), places)


class WordEncoder:
    """Encodes texts with a tokenizer that cuts lower-case words into pieces as `PIECE` does.

    Every distinct piece is encoded once, and every distinct word cut once. Both are
    remembered until there are `most` words.
    """

    def __init__(self, tokenizer_file: str, most: int = 1_000_000) -> None:
        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        self.model, self.bytes = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.forget()

    def forget(self) -> None:
        self.words: dict[bytes, int] = {}
        self.pieces: dict[str, int] = {}
        self.pieces_of_words, self.ids_of_pieces = Sequences(), Sequences()
        # Splitting leaves an empty word where a text begins or ends with white space.
        self.words[b""] = self.pieces_of_words.add([])
        self.pieces["\n"] = self.ids_of_pieces.add([])

    def learn(self, words: list[bytes]) -> None:
        """Remember the pieces of new words."""
        text = b"\n".join(words).decode("utf-8", "replace")
        if UNUSUAL.search(text):
            usual = []
            for word in words:
                if UNUSUAL.search(decoded := word.decode("utf-8", "replace")):
                    piece = self.ids_of_pieces.add(self.tokenizer.encode(decoded, add_special_tokens=False).ids)
                    self.words[word] = self.pieces_of_words.add([piece])
                else:
                    usual.append(word)
            words, text = usual, b"\n".join(usual).decode("utf-8", "replace")
        # Capital sigma is lowered without regard to its place in the word.
        pieces = PIECE.findall(normalize("NFC", text).replace("Σ", "σ").lower())
        if new := list(set(pieces).difference(self.pieces, "\n")):
            # The characters that stand for the pieces' bytes; a line feed's is between the pieces.
            plain = self.bytes.pre_tokenize_str("\n".join(new))[0][0].split("Ċ")
            tokenize = self.model.tokenize
            self.pieces.update(zip(new, self.ids_of_pieces.add_all([[t.id for t in tokenize(piece)] for piece in plain]), strict=True))
        # The line feed behind a word stays with it, as a piece without ids.
        found = np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces))
        if words:
            ends = np.append(np.flatnonzero(found == self.pieces["\n"]) + 1, len(found)) + len(self.pieces_of_words.pool)
            first = len(self.pieces_of_words.ends) - 1
            self.pieces_of_words.pool.frombytes(found.tobytes())
            self.pieces_of_words.ends.frombytes(ends.astype(np.int64).tobytes())
            self.words.update(zip(words, range(first, first + len(words)), strict=True))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All binary texts' ids in a row, `end_id` after each text, and where each text ends. Null texts are empty."""
        if len(self.words) > self.most:
            self.forget()
        # The texts are seen as strings without a check, since they may hold bytes that are no characters.
        words = pc.ascii_split_whitespace(texts.fill_null(b"").cast(pa.large_binary()).view(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if new := [word for word in distinct if word not in self.words]:
            self.learn(new)
        pieces, piece_ends = self.pieces_of_words.joined(np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct)))
        ids, id_ends = self.ids_of_pieces.joined(pieces)
        bounds = np.append(0, id_ends)[np.append(0, piece_ends)]
        ids, word_ends = runs(ids.astype(np.uint32), bounds, coded.indices.to_numpy())
        text_ends = np.append(0, word_ends)[np.cumsum(words.value_lengths().to_numpy())]
        return np.insert(ids, text_ends, end_id), text_ends + np.arange(1, len(texts) + 1)


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, whose remembered words serve its later tasks too."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(tokenizer_file)


FILES = "part long, segment long, path string, at long, bytes long, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", segment_ids: int = 2_000_000) -> DataFrame:
    """Encode all documents into binary files in ascending id order; returns their segments.

    Each task writes one file of its range of ids, in segments of about `segment_ids` ids
    that each have their own grammar. Null texts are empty and null ids come first. A file
    has a name of its own for each attempt, and only files of attempts that succeeded are
    listed. The tokenizer must take white space as a mere separator of words.

    Columns: part, segment (order of the segments), path, at, bytes (place in the file),
    n_docs, n_ids, and start, the number of ids in all segments before.
    """
    folder = new_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, rows = word_encoder(tokenizer_file), TaskContext.get().partitionId(), []
        system, root = file_system(folder)
        system.create_dir(root)
        name = f"part-{part:06d}-{TaskContext.get().taskAttemptId()}.ids"
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def close_segment() -> None:
            sizes = np.cumsum([0, *(len(ids) for _, ids, _ in waiting)])
            ids, ends = np.concatenate([x[1] for x in waiting]), np.concatenate([x[2] + n for x, n in zip(waiting, sizes, strict=False)])
            data = pack(np.concatenate([x[0] for x in waiting]), ids, ends, encoder.vocabulary, end_id)
            rows.append({"part": part, "segment": len(rows), "path": f"{folder}/{name}", "at": out.tell(), "bytes": len(data), "n_docs": len(ends), "n_ids": len(ids)})
            out.write(data)
            waiting.clear()

        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for start in range(0, len(batch), 1_000):
                    own = batch.slice(start, 1_000)
                    ids, ends = encoder.encode(own.column(1), end_id)
                    waiting.append((own.column(0).fill_null(NO_ID).to_numpy(), ids, ends))
                    if sum(len(x[1]) for x in waiting) >= segment_ids:
                        close_segment()
            if waiting:
                close_segment()
        yield from pa.Table.from_pylist(rows, pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in FILES.split(", ")])).to_batches()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    files = stored(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, FILES), "token-segments")
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(segments: DataFrame) -> DataFrame:
    """One row for each document in the files: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it; the checksum is that of the document's
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["path"])
                with system.open_input_file(path) as file:
                    segment = Segment(file.read_at(row["bytes"], row["at"]))
                ids, lengths = segment.documents()
                data, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(segment.doc_ids, mask=segment.doc_ids == NO_ID),
                        pa.array(row["start"] + np.cumsum(lengths) - lengths),
                        pa.array(lengths),
                        pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends - 4 * lengths, ends, strict=True)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return spread(segments, "path", "at").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

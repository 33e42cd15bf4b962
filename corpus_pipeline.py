"""Makes a training corpus of token files out of raw documents, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpanel.llm.queries import clean_stage, distinct_stage, mixed_stage, passing_stage, table, token_stage
from finpanel.llm.storage import stored

#: Each stage is a function of (spark, documents, data folder); its result is stored and is the next one's documents.
STAGES = [
    ("quality rules", passing_stage),
    ("near-duplicate removal", distinct_stage),
    ("benchmark decontamination", clean_stage),
    ("source mix", mixed_stage),
    ("token files", token_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the token files' documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

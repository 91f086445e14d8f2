"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and
the folder of input tables. All stages but the last return documents with
their columns; ``run`` writes each stage's result to the cluster's shared
folder and reads it back, so that a lost executor costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.llm.common import read_table
from turnscope.llm.contamination import without_contaminated
from turnscope.llm.lines import dedup_lines
from turnscope.llm.packing import TOKENIZER_FILE, pack
from turnscope.llm.quality import GOOD, quality_score, train_quality
from turnscope.llm.simhash import one_of_each_group
from turnscope.plans.workspace import written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the documents' labels."""
    network = train_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(spark, network) >= GOOD)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three or more lines that occurred before out of the texts."""
    return dedup_lines(docs).select(*[F.col(f"`{name}`") for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, next to related ones."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed pieces of everything that the stages keep of ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

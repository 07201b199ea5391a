"""Raw documents to training tokens, in five stages.

Each stage takes what the one before has kept, decides on whole texts, and is written
to the shared folder before the next one reads it, so a lost executor or a restarted
job never repeats more than one stage. All but the last return the columns of
``documents``; the last lists the token files' contents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopscope.llm.columns import pass_through, stored_order
from shopscope.llm.decontaminate import remove_contaminated
from shopscope.llm.language import fit_languages, identify_languages
from shopscope.llm.mixture import cycling_weights, mix_sources
from shopscope.llm.simhash import keep_one_of_each
from shopscope.llm.token_files import store_tokens, word_tokenizer
from shopscope.llm.training import held_out
from shopscope.session import work_path
from shopscope.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language the identifier rejects."""
    model = fit_languages(docs.filter(~held_out()))
    return pass_through(docs, {"text"}, lambda rows: identify_languages(rows, model).filter("not rejected"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw the training mix; a document taken more than once stands there as often."""
    return pass_through(docs, {"doc_id", "text", "source"}, lambda rows: mix_sources(rows, cycling_weights(rows)))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files, in the order of the mix, and list them."""
    return store_tokens(docs, word_tokenizer(), stored_order(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a dataset folder."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

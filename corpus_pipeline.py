"""Build packed training sequences from raw documents: language filtering, exact and near deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The three filter
stages preserve all columns. This module belongs to ``latebird.llm``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latebird.llm.corpus import (
    read_corpus_table,
    repartition_if_small,
    get_tokenizer_path,
)
from latebird.llm.exact_dedup import drop_exact_duplicates
from latebird.llm.language import (
    UNDETERMINED,
    fit_language_model,
    filter_by_language_score,
)
from latebird.llm.near_dedup import drop_near_duplicates
from latebird.llm.packing import pack
from latebird.llm.pieces import tokenize_into_pieces
from latebird.session import get_session
from latebird.sources.storage import materialize_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents not mainly in a known language.

    Texts that are null or contain no letters are always dropped. If no document is labelled, only those are dropped.
    """
    model = fit_language_model(docs)
    if model.languages == [UNDETERMINED]:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return filter_by_language_score(repartition_if_small(docs), model)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per connected component.

    Texts are connected if they share 80% of their five-word shingles. Texts that are null or have no words are kept.
    """
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a sequence. Null or empty text is one end token."""
    return pack(tokenize_into_pieces(docs, get_tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)

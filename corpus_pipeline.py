"""From raw documents to the token ids of a training mix.

Each stage consumes the full output of the previous one, and all but the last return rows of the
documents table. :func:`run` materialises intermediate results in the shared scratch directory, so
losing an executor only reruns its own tasks. Extra columns pass through regardless of name, texts
are never truncated, and empty input produces empty output.

    python corpus_pipeline.py --data FOLDER --output FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.chunked_bpe import encode_documents
from skyledger.llm.frames import limit_arrow_batch_size, word_count
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.language import filter_by_language_score, fit_language_filters
from skyledger.llm.mixing import apply_mix_plan
from skyledger.llm.quality_rules import filter_by_rules
from skyledger.llm.queries import read_table, plan_standard_mix
from skyledger.scratch import materialise, release_scratch
from skyledger.session import build_session


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts count as too short."""
    return filter_by_rules(docs)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents whose text matches one of the languages labelled in the corpus.

    A document's own ``lang`` may be null. Texts with no letters are dropped. If no document has a
    language label, all documents are dropped.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    A repeated row is kept once. Rows with no id or no words are never treated as duplicates.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 2x) the documents of each source to meet its target.

    Null is treated as a separate source. Texts with no words are never sampled.
    """
    return apply_mix_plan(plan_standard_mix(docs, word_count("text")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row of the mix as token ids, including repeats. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    return encode_documents(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all :data:`STAGES` on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    try:
        run(build_session("corpus pipeline"), args.data).write.parquet(args.output)
    finally:
        release_scratch()


if __name__ == "__main__":
    main()

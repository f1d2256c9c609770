"""From raw documents to the token ids of a training mix.

Each stage writes Parquet to shared storage and the next reads it back, so losing an executor only
recomputes its partitions of the current stage. All stages but the last preserve the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyard import filesystem
from tallyard.llm.exact_dedup import drop_exact_duplicates
from tallyard.llm.mixing import sample_mixture
from tallyard.llm.near_dedup import drop_near_duplicates
from tallyard.llm.piece_model import load_model
from tallyard.llm.quality import drop_low_quality, train_classifier
from tallyard.llm.queries import read_table
from tallyard.llm.tokenizing import encode_documents
from tallyard.scratch import new_scratch_folder
from tallyard.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``data_dir``.

    Without labels, all rows are kept. Null text is scored as an empty string, and duplicate rows
    are kept or dropped together.
    """
    return drop_low_quality(
        docs, train_classifier(docs, read_table(spark, data_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents match at a similarity threshold of 80% on five-word shingles. Rows with no words or
    no id are kept, and duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample 60% of the tokens, downweighting large sources, languages and topics.

    A null source or language is treated as ``unknown``, and duplicate rows are kept or dropped
    together.
    """
    return sample_mixture(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row with the model in ``TOKENIZER_DIR`` and check that its text round-trips.

    Null and empty texts produce no tokens, and duplicate rows are preserved.
    """
    return encode_documents(docs, load_model())


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output.

    Stage outputs are written under ``output_dir`` and must not already exist. By default a new
    scratch directory is used.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_path = filesystem.join(output_dir, name)
        stage(spark, docs, data_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="a data folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the stages' tables"
    )
    args = parser.parse_args(argv)
    run(build_session(app_name="tallyard corpus"), args.input, args.output)


if __name__ == "__main__":
    main()

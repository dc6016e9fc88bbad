"""Convert raw documents to packed training sequences: `spark-submit corpus_pipeline.py <folder> <target> [<work>]`.

The input folder contains the `documents`, `labels` and `benchmark` tables. Every stage except the last returns the
retained documents with their original columns. The first stage drops null, empty and very short texts. Duplicate rows
and null ids pass through until near-duplicate removal keeps one row per text. Texts are never truncated on read, and
empty input produces empty output. See each operator's docstring for details. If a `work` folder is given, an
interrupted run resumes after its last completed stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.llm import packing
from claimladder.llm.decontamination import remove_contaminated
from claimladder.llm.documents import read_table
from claimladder.llm.line_dedup import without_repeated_lines
from claimladder.llm.near_duplicates import drop_near_duplicates
from claimladder.llm.quality import filter_by_quality
from claimladder.llm.queries import train_labeller
from claimladder.session import build_session
from claimladder.sources import files
from claimladder.sources.scratch import scratch_folder
from claimladder.sources.warehouse import Warehouse


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are mostly content."""
    return filter_by_quality(docs, train_labeller(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each in only one document."""
    return without_repeated_lines(docs)


def minhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain benchmark text."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position, for use with `packing.assemble_sequences`."""
    return packing.pack(packing.tokenize_and_split(docs)).pieces.withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("minhash_near_dedup", minhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing intermediate results to the shared scratch folder by default.

    A `work` folder stores the results for a single corpus. Stages whose output it already contains are skipped.
    """
    warehouse = Warehouse(spark, work or files.unique_path(scratch_folder(spark)))
    docs = read_table(spark, sf_dir, "documents")
    committed_version = warehouse.version()
    corpus_path = files.qualify_path(spark, str(sf_dir))
    if committed_version.marks.get("corpus", corpus_path) != corpus_path:
        raise ValueError(
            f"{warehouse.root} holds the stages of {committed_version.marks['corpus']}."
        )
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        if name not in committed_version.tables:
            with warehouse.draft() as draft:
                draft.replace(name, stage(spark, docs, sf_dir))
                draft.marks["corpus"] = corpus_path
        docs = warehouse.read(name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    if len(sys.argv) not in (3, 4):
        sys.exit(__doc__)
    run(build_session(), sys.argv[1], *sys.argv[3:]).write.parquet(sys.argv[2])

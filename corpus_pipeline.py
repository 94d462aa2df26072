"""From raw documents to packed training sequences: filter, de-duplicate, mix and pack.

``run`` applies the stages in order.  Each stage's result is written as a Parquet table
in the shared checkpoint folder and read back as the next stage's input.  All stages but
the last return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.exact_dedup import exact_duplicates
from txnlake.llm.mixing import mix_sources
from txnlake.llm.near_duplicates import near_duplicate_components
from txnlake.llm.packing import pack_documents, read_tokenizer
from txnlake.llm.toxicity import with_toxicity
from txnlake.workspace import pin

TOXIC_FROM = 0.3
#: Rows of one file are numbered within so many bits.
FILE_ROWS_BITS = 40


def _free(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number for each row that is the same at every reading, and that column's name.

    In a stored table, a row's file and its place there make the number, so nothing is
    copied.  Documents that are still to be computed are stored first.
    """
    if not docs._jdf.queryExecution().analyzed().children().isEmpty():
        docs = pin(docs)
    try:
        stored = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = pin(docs)
        stored = docs.metadataColumn("_metadata")
    row, file, first = (_free(name, docs) for name in ("_row", "_file", "_first"))
    placed = docs.select("*", stored.getField("file_path").alias(file), stored.getField("row_index").alias(row))
    names = sorted(r[0] for r in placed.select(file).distinct().collect())
    files = docs.sparkSession.createDataFrame([(name, k << FILE_ROWS_BITS) for k, name in enumerate(names)], f"{file} string, {first} bigint")
    return placed.join(F.broadcast(files), file).withColumn(row, F.col(first) + F.col(row)).drop(file, first), row


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the limit; the scores are learned from all labels.

    Rows are judged one by one, so null and repeated ids do no harm.  Null and empty texts stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    numbered, row = _with_row(docs)
    score = _free("_toxicity", numbered)
    toxic = with_toxicity(numbered.select(row, "doc_id", "text"), labels, score).where(F.col(score) >= TOXIC_FROM)
    return numbered.join(toxic.select(row), row, "anti").drop(row)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of identical texts: the one with the largest id.

    Null and empty texts are copies of each other.  Of repeated rows one stays, and a row
    without an id stays only if no copy has one.
    """
    numbered, row = _with_row(docs)
    kept = exact_duplicates(numbered, row_column=row).where("kept").select(F.col("row").alias(row))
    return numbered.join(kept, row, "semi").drop(row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: five-word shingles, 80 per cent alike.

    Rows are told apart by number, not by id.  Texts without words are nobody's copy and stay.
    """
    numbered, row = _with_row(docs)
    groups = near_duplicate_components(numbered, id_column=row)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return numbered.join(kept, row, "semi").drop(row)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows as often as the mix of sources takes them.

    A null source counts as a source of its own.  Texts without words add nothing to the mix.
    """
    numbered, row = _with_row(docs)
    copies = _free("_copies", docs)
    taken = mix_sources(numbered.select(F.col(row).alias("doc_id"), "text", "source")).where("copies > 0").select(F.col("doc_id").alias(row), F.col("copies").alias(copies))
    repeated = numbered.join(taken, row).withColumn(copies, F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = pin(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Prepare a training corpus: drop toxic documents and near copies, cut repeated passages, drop benchmark leaks, pack.

Every stage takes what the one before kept, written as Parquet and read again, so a stage that
fails can be run anew without the others.

Documents have ``doc_id`` and ``text``, and any other columns, which pass through unread. A null or empty text is a document like
any other: it is clean, holds no passage or benchmark item, and all such texts are copies of each other. Texts are read
whole, however long. Of repeated rows one stays. An empty table gives an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.decontamination import find_leaks
from tremor.llm.packing import pack_documents
from tremor.llm.simhash import near_duplicate_groups
from tremor.llm.substrings import remove_repeated_passages
from tremor.llm.tokens import tokenizer_path
from tremor.llm.toxicity import fit_lexicon, remove_toxic
from tremor.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from ``labels``, scores below one half."""
    return remove_toxic(spark, docs, fit_lexicon(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from each group of near copies, and one row of those that share its id."""
    groups = near_duplicate_groups(spark, docs, shingle_words=3, distance=2)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that one of smaller id holds; ``n_chars``, if there, is counted anew."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    kept = remove_repeated_passages(spark, docs, window=50, keep=others)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select([F.col("`" + c.replace("`", "``") + "`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``, word for word or reworded."""
    leaks = find_leaks(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 ids."""
    return pack_documents(spark, docs, tokenizer_path("word_bpe_49k.json"), length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder of the tables) and works on all that the one before kept.
Stages are written as Parquet and read again, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.llm.common import Scratch
from tooltally.llm.decontamination import find_contamination
from tooltally.llm.ngram_join import similar_documents
from tooltally.llm.packing import pack_documents
from tooltally.llm.quality import fit_quality, is_held_out, quality_scores
from tooltally.llm.repeats import remove_repeats


#: Benchmark items of fewer words are no leak: they stand in any text.
LEAST_ITEM_WORDS = 5


def own_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names that no operator's result has, and what each column is called there."""
    names = {c: f"__doc_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    Null and empty texts are judged like others. Repeated rows get equal scores. Without labels every
    document stays.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where(~is_held_out())
    model = fit_quality(docs.select("doc_id", "text"), labels)
    named, names = own_names(docs)
    scored = quality_scores(named, model, text_col=names["text"], keep=named.columns)
    return scored.where("score >= 0.3").select(*named.columns).toDF(*docs.columns)


def row_key():
    """Tells rows apart that have no id or share one; rows equal in id and text are one."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without an id come last."""
    keyed = docs.withColumn("__row", row_key())
    groups = similar_documents(keyed, id_col="__row").select("__row", "component_id").distinct()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    kept = keyed.select("doc_id", "__row").join(groups, "__row").groupBy("component_id").agg(F.min_by("__row", place).alias("__row"))
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents of which nothing is left go.

    Null and empty texts stay. Of rows equal in id and text all stay whole, as none is earlier.
    """
    named, names = own_names(docs)
    rest = remove_repeats(named, id_col=names["doc_id"], text_col=names["text"], keep=named.columns)
    # a cut may end inside a character: what is left of it goes
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col(names["text"])).otherwise(whole)
    rest = rest.withColumn("kept", text).where("n_removed = 0 or trim(kept) <> ''")
    columns = {c: F.col(n) for c, n in names.items()} | {"text": F.col("kept")}
    columns["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return rest.select(*[columns[c].alias(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark.

    Items of fewer than ``LEAST_ITEM_WORDS`` words are not looked for; how many is logged. Null and
    empty texts hold nothing.
    """
    keyed = docs.withColumn("__row", row_key())
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").withColumn(
        "__long", F.coalesce(F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))) >= LEAST_ITEM_WORDS, F.lit(False)))
    short = items.where("not __long").count()
    if short:
        logging.getLogger(__name__).warning("%d benchmark items of under %d words are not looked for", short, LEAST_ITEM_WORDS)
    leaks = find_contamination(keyed, items.where("__long"), id_col="__row").select("__row").distinct()
    return keyed.join(leaks, "__row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens: one row per piece, with its token ids.

    A training job sorts the pieces by ``sequence_id`` and ``offset`` and joins their ``ids``. Null text
    is an empty document, which is one token long.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{k}")
        if k > 0:
            scratch.drop(f"stage-{k - 1}")
    return docs

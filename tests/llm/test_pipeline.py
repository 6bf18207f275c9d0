"""Each stage of the corpus pipeline takes effect on what the one before it kept."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlake.llm import decontamination, packing, secrets, similarity
from tickerlake.session import new_work_dir


@pytest.fixture(scope="module")
def stages(spark):
    """The documents, then the result of every stage."""
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = [spark.read.parquet(f"{base_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        path = new_work_dir(spark, "pipeline-test")
        stage(spark, found[-1], base_dir).write.parquet(path)
        found.append(spark.read.parquet(path))
    return base_dir, found


def ids(docs):
    return {row.doc_id for row in docs.select("doc_id").distinct().collect()}


def test_stages_keep_the_columns_and_only_drop_documents(stages):
    _, (docs, *filtered, _) = stages
    for before, after in zip([docs, *filtered], filtered):
        assert after.dtypes == docs.dtypes
        assert ids(after) <= ids(before) and after.count() > 0.5 * before.count()


def test_nothing_is_left_for_a_stage_to_find(spark, stages):
    base_dir, (_, _, distinct, clean, redacted, _) = stages
    assert similarity.similar_documents(distinct).where("component_id <> doc_id").count() == 0
    assert decontamination.find_items(clean, spark.read.parquet(f"{base_dir}/benchmark.parquet")).count() == 0
    assert ids(redacted) == ids(clean)
    changed = clean.join(redacted.select("doc_id", F.col("text").alias("after")), "doc_id").where("text <> after")
    assert ids(changed) == ids(secrets.find_secrets(clean).where("size(secret_spans) > 0"))


def test_every_kept_document_is_packed(stages):
    *_, redacted, packed = stages[1]
    assert ids(packed) == ids(redacted)


def test_packed_ids_are_the_texts(stages):
    *_, redacted, packed = stages[1]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = packing.load_encoding(file.read())
    found = {}
    for piece in packed.orderBy("doc_id", "start").collect():
        found[piece.doc_id] = found.get(piece.doc_id, b"") + piece.ids
    for doc in redacted.collect():
        *own, end = np.frombuffer(found[doc.doc_id], dtype="<u4").tolist()
        assert end == 1 and encoding.decode(own) == (doc.text or "")

"""Main text of web pages: the article, without what stands around it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.block_labeller import features, trained_labeller
from tidewater.llm.page_blocks import page_blocks

#: Pages that are labelled together.
BATCH_PAGES = 250
#: Chance from which on a block is kept. A lost paragraph costs more than a kept caption.
THRESHOLD = 0.2


def extract_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``pages`` with ``text`` and ``n_blocks`` in place of ``html``.

    ``text`` has the blocks that the labeller gives to the article, in page order and one
    per line. It is empty for a null or empty page and for one without an article. Other
    columns pass through, except for those named ``text`` or ``n_blocks``.
    """
    pages = pages.drop("text", "n_blocks")
    rest = [c for c in pages.columns if c != "html"]
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_PAGES):
                batch = whole.slice(at, BATCH_PAGES)
                blocks = [page_blocks((h or b"").decode("utf-8", "replace")) for h in batch["html"].to_pylist()]
                chances = shared.value.label([features(b) for b in blocks])
                texts = [[b.text for b, c in zip(page, chance, strict=True) if c >= threshold] for page, chance in zip(blocks, chances, strict=True)]
                new = [pa.array(["\n".join(t) for t in texts], pa.string()), pa.array([len(t) for t in texts], pa.int32())]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *new], [*rest, "text", "n_blocks"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html"]
    return pages.withColumn("html", F.col("html").cast("binary")).mapInArrow(extract, ", ".join([*kinds, "text string", "n_blocks int"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_blocks")

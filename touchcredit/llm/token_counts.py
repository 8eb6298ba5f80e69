"""Counts the tokens of documents in flat, unindexed token files.

Such a file is nothing but token ids in a row, with an end-of-document id after
each document. It is cut into blocks of fixed size, and each task looks for the
end ids of its blocks with one vectorised comparison. A document that crosses a
block boundary is stitched by a prefix scan over the blocks of its file: each
block learns where the last document before it ended, and how many there were.
The scan sees three numbers per block, never tokens.

Odd input: tokens after the last end id are a document without an end; two end
ids in a row enclose a document of no tokens; an empty file has no documents; a
rest too short for a token is ignored; a file listed twice is counted twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.sources.tables import stored

BLOCK_TOKENS = 4 << 20


def token_counts(files: DataFrame, end_token: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, start, n_tokens, ended): a row for each document, in file order from 0.

    ``files`` has the path (URI or local path on storage that all executors
    share) and n_bytes of each token file. ``n_tokens`` leaves out the end id.
    """
    width = np.dtype(token_type).itemsize

    def find(batches):
        for batch in batches:
            for listed, path, total, block in zip(*(batch[c].to_pylist() for c in ("file", "path", "total", "block"))):
                store, name = fs.FileSystem.from_uri(path)
                at = block * block_tokens
                n = min(block_tokens, total - at)
                with store.open_input_file(name) as f:
                    f.seek(at * width)
                    tokens = np.frombuffer(f.read(n * width), token_type)
                ends = np.flatnonzero(tokens == end_token) + at
                ended = np.ones(len(ends), bool)
                if at + n == total and tokens[-1] != end_token:
                    ends, ended = np.append(ends, total), np.append(ended, False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.int64()) for x in (listed, block, len(ends), int(ends[-1]) if len(ends) else None)] + [pa.array([ends]), pa.array([ended])],
                    ["file", "block", "n", "last_end", "ends", "ended"],
                )

    listed = stored(files.select("path", F.expr(f"n_bytes div {width}").alias("total")).withColumn("file", F.monotonically_increasing_id()), "token-files")
    blocks = listed.where("total > 0").withColumn("block", F.explode(F.expr(f"sequence(0L, (total - 1) div {block_tokens})")))
    dealt = blocks.repartition("file", "block").select("file", "path", "total", "block")
    found = dealt.mapInArrow(find, "file bigint, block bigint, n bigint, last_end bigint, ends array<bigint>, ended array<boolean>")
    found = stored(found, "document-ends")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        F.coalesce(F.max("last_end").over(before), F.lit(-1)).alias("previous"),
    )
    each = found.join(scan, ["file", "block"]).select("file", "first", "previous", "ends", F.posexplode(F.arrays_zip("ends", "ended")).alias("i", "x"))
    start = F.when(F.col("i") == 0, F.col("previous")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    counted = each.select("file", (F.col("first") + F.col("i")).alias("document"), start.alias("start"), (F.col("x.ends") - start).alias("n_tokens"), F.col("x.ended").alias("ended"))
    return counted.join(listed.select("file", "path"), "file").select(F.col("path").alias("file"), "document", "start", "n_tokens", "ended")

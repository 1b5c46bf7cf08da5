"""Packing of tokenized documents into fixed windows with a controlled mixture of sources.

Documents are encoded and dealt to lanes by the hash of their id, which
spreads every source over all lanes. Within a lane, each source is a queue.
Deficit round-robin fills the windows: every source earns credit by its
target share of the tokens packed so far, and the source with the most credit
is served next, up to a turn's length. Credit that is left when a window is
full carries on to the next window, and credit left at the end of a lane is
what the next lane starts with.

No token is dropped: when a source runs dry, the others fill its place.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from friendwalk.llm.byte_pairs import load_ranks
from friendwalk.llm.texts import sliced, with_text_columns
from friendwalk.session import materialize

# How byte-level tokenizers split a text before they merge bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, source string, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def id_type(tokenizer: str, end_id: int) -> str:
    """Smallest unsigned type that holds every id of the tokenizer: two bytes for most vocabularies."""
    highest = max(end_id, *load_ranks(tokenizer).values(),
                  *Tokenizer.from_file(tokenizer).get_added_tokens_decoder())
    return "<u2" if highest < 1 << 16 else "<u4"


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """``doc_id, source, ids, n`` per document: ids as little-endian bytes of their ``id_type``, closed by ``end_id``.

    ``tokenizer`` is the path of a byte-level ``.json`` tokenizer file. Its
    special tokens, written out in a text, become their own ids.
    """
    kind = id_type(tokenizer, end_id)

    def make():
        special = {t.content: k for k, t in Tokenizer.from_file(tokenizer).get_added_tokens_decoder().items()}
        encoding = tiktoken.Encoding("documents", pat_str=BYTE_PATTERN, mergeable_ranks=load_ranks(tokenizer),
                                     special_tokens=special)

        def compute(texts: list[str]) -> list:
            ids = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), end_id).astype(kind) for t in texts]
            return [[x.tobytes() for x in ids], [len(x) for x in ids]]
        return compute

    return with_text_columns(documents.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source")),
                             "ids binary, n long", make).select("doc_id", "source", "ids", "n")


def sum_before(rows: DataFrame, keys: list[str], value: str, name: str, block: int = 4096) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``value`` over the rows of the same ``keys`` in earlier lanes.

    Lanes are summed in blocks first, so no task sorts more than a block of
    lanes, or one row per block.
    """
    blocked = rows.withColumn("_block", F.floor(F.col("lane") / block))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum"))
              .select(*keys, "_block", F.coalesce(F.sum("_sum").over(
                  earlier.partitionBy(*keys).orderBy("_block")), F.lit(0)).alias("_before")))
    inside = F.coalesce(F.sum(value).over(earlier.partitionBy(*keys, "_block").orderBy("lane")), F.lit(0))
    return (blocked.withColumn(name, inside).join(blocks, [*keys, "_block"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_block", "_before"))


def with_carried_credit(lanes: DataFrame, shares: DataFrame, block: int = 4096) -> DataFrame:
    """``lane, source, share, credit``: what each source is owed when its lane begins.

    ``lanes`` has the tokens ``n`` per lane and source, ``shares`` the target
    ``share`` per source. The credit is the share of all tokens in earlier
    lanes, less the source's own.
    """
    sums = lanes.groupBy("lane").agg(F.sum("n").alias("all"))
    before = sum_before(sums, [], "all", "all_before", block).select("lane", "all_before")
    return (sum_before(lanes, ["source"], "n", "own_before", block).join(before, "lane").join(shares, "source")
            .select("lane", "source", "share", (F.col("share") * F.col("all_before") - F.col("own_before")).alias("credit")))


def fill_windows(queues: dict[str, deque], shares: dict[str, float], credit: dict[str, float], window: int,
                 turn: int) -> Iterator[tuple]:
    """Pieces ``(doc_id, source, start, ids, doc_tokens, window number, offset)`` of one lane's documents."""
    names = sorted(queues)
    share = np.array([shares.get(s, 0.0) for s in names])
    owed = np.array([credit.get(s, 0.0) for s in names])
    number, offset = 0, 0
    while names:
        k = int(owed.argmax())
        doc_id, ids, start = queues[names[k]][0]
        size = min(turn, len(ids) - start, window - offset)
        yield doc_id, names[k], start, ids[start:start + size].astype("<u4").tobytes(), len(ids), number, offset
        owed += share * size
        owed[k] -= size
        offset += size
        if offset == window:
            number, offset = number + 1, 0
        if start + size < len(ids):
            queues[names[k]][0] = (doc_id, ids, start + size)
        else:
            queues[names[k]].popleft()
            if not queues[names[k]]:
                share, owed = np.delete(share, k), np.delete(owed, k)
                del names[k]


def pack_documents(documents: DataFrame, tokenizer: str, work_path: str, *, window: int = 2048, turn: int = 512,
                   lane_tokens: int = 1_000_000, end_id: int = 1,
                   shares: DataFrame | None = None) -> DataFrame:
    """Pieces of documents, laid end to end in windows of ``window`` tokens.

    Returns ``doc_id, source, start, ids, doc_tokens, sequence_id, offset``
    per piece, ``ids`` as little-endian 32-bit bytes. Only the last window of
    a lane of about ``lane_tokens`` may be short. ``shares`` (``source,
    share``) sets the mixture; by default it is that of the documents. Null
    texts and empty ones are one closing token; null sources are one source.
    """
    encoded = materialize(encode_documents(documents, tokenizer, end_id), f"{work_path}/encoded")
    total = encoded.agg(F.sum("n")).first()[0] or 0
    n_lanes = max(1, round(total / lane_tokens))
    dealt = encoded.withColumn("lane", F.pmod(F.xxhash64("doc_id", "n"), F.lit(n_lanes)))
    if shares is None:
        shares = encoded.groupBy("source").agg((F.sum("n") / F.lit(float(max(total, 1)))).alias("share"))
    owed = with_carried_credit(dealt.groupBy("lane", "source").agg(F.sum("n").alias("n")), shares)
    nothing = F.lit(None)
    rows = (dealt.select("lane", "source", "doc_id", "ids", nothing.cast("double").alias("share"),
                         nothing.cast("double").alias("credit"))
            .unionByName(owed.select("lane", "source", nothing.cast("long").alias("doc_id"),
                                     nothing.cast("binary").alias("ids"), "share", "credit"))
            .repartition("lane").sortWithinPartitions("lane", F.xxhash64("doc_id"), "doc_id"))

    kind = id_type(tokenizer, end_id)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(lane: int) -> Iterator[pa.RecordBatch]:
            pieces = []
            for piece in fill_windows(queues, share, credit, window, turn):
                pieces.append((*piece[:5], (lane << 32) + piece[5], piece[6]))
                if len(pieces) == 20_000:
                    yield record(pieces)
                    pieces = []
            if pieces:
                yield record(pieces)

        current, queues, share, credit = None, {}, {}, {}
        for batch in sliced(batches):
            for lane, source, doc_id, ids, part, owes in zip(*(c.to_pylist() for c in batch.columns)):
                if lane != current:
                    if current is not None:
                        yield from packed(current)
                    current, queues, share, credit = lane, {}, {}, {}
                if ids is None:
                    share[source], credit[source] = part, owes
                else:
                    queues.setdefault(source, deque()).append((doc_id, np.frombuffer(ids, kind), 0))
        if current is not None:
            yield from packed(current)

    def record(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names=names)

    types = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in PIECES.split(", ")]
    return rows.select("lane", "source", "doc_id", "ids", "share", "credit").mapInArrow(run, PIECES)

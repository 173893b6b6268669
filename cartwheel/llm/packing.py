"""Pack tokenised documents into as few fixed-length training sequences as possible.

Each document becomes its ids and an end id, and only longer ones are cut into
pieces. The number of pieces of each length is all that the plan needs (see
:mod:`cartwheel.llm.bin_plan`), so the plan is small however many documents there
are. Pieces are then numbered within their length and look up their place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.bin_plan import plan
from cartwheel.llm.byte_bpe import ByteBpe
from cartwheel.llm.numbering import numbered
from cartwheel.session import stored

SEQUENCE_LENGTH = 2048
END_ID = 0

_encoders: dict[int, ByteBpe] = {}


def encoder(vocabulary: str) -> ByteBpe:
    """One encoder per worker process, kept with its cache from task to task."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _encoders:
        _encoders[key] = ByteBpe(vocabulary)
    return _encoders[key]


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: the document's id, ``piece`` (from 0), ``start`` (ids
    before it), ``length``, ``ids_crc32`` and, if asked for, the ``ids``.

    All pieces of a document but its first are full. A null text is empty and
    gives a single end id; repeated rows are repeated.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    fields = [("piece", T.IntegerType(), pa.int32()), ("start", T.LongType(), pa.int64()), ("length", T.LongType(), pa.int64()), ("ids_crc32", T.LongType(), pa.int64())]
    if with_ids:
        fields.append(("ids", T.ArrayType(T.IntegerType()), pa.list_(pa.int32())))
    schema = T.StructType([rows.schema[0], *(T.StructField(name, kind) for name, kind, _ in fields)])
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            owner, found = [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + end)
                total = len(ids) // 4
                starts = [0, *range(total % width or width, total, width)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    part = ids[4 * a : 4 * b]
                    owner.append(row)
                    found.append((piece, a, b - a, zlib.crc32(part), *([np.frombuffer(part, "<i4")] * with_ids)))
            columns = list(zip(*found, strict=True)) or [[] for _ in fields]
            arrays = [pa.array(c, kind) for c, (_, _, kind) in zip(columns, fields, strict=True)]
            own = batch.column(0).take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays([own, *arrays], names=schema.names)

    return rows.mapInArrow(cut, schema)


def packed(pieces: DataFrame, spread_by: list[str], width: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` of at
    most ``width``. Sequences are numbered from 0 and filled from 0 without gaps."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = plan(counts, width).segments
    places.sort(key=lambda s: (s.length, s.first))
    table = np.array([(s.length, s.first, s.sequence, s.offset) for s in places], np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    ranked = numbered(pieces, "length", [F.col(c) for c in spread_by], "_rank")
    out = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shared.value
        key = t[:, 0] << 44 | t[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(key, length << 44 | rank, "right") - 1
            own = [batch.column(c) for c in pieces_columns]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(t[at, 2] + rank - t[at, 1]), pa.array(t[at, 3])], names=out.names
            )

    pieces_columns = pieces.columns
    return ranked.select(*pieces_columns, "_rank").mapInArrow(place, out)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = stored(token_pieces(docs, tokenizer_file, id_col, text_col, width, with_ids), "packing")
    return packed(pieces, [id_col, "piece", "ids_crc32"], width)

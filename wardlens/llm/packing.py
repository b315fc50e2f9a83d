"""Pack tokenised documents into training sequences using Harmonic bin packing (Lee and Lee, 1985)."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from wardlens.llm.rows import text_bytes
from wardlens.llm.tasks import map_rows
from wardlens.llm.token_ids import ID_BYTES, encoder_for, ids_to_bytes

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, start: int, stop: int) -> "Piece":
        """Return the slice from ``start`` to ``stop`` (exclusive), relative to this piece."""
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(
            self.doc_id, self.start + start, stop - start, ids, self.doc_tokens
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    classes: int = 32,
    slack: float = 0.04,
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece has ``doc_id``, ``start``, ``length``, its ``ids`` (little-endian unsigned 32-bit), the document's
    ``doc_tokens``, and its ``offset`` in the sequence ``sequence_id``. Each document ends with ``end_id``.

    Lengths between ``capacity / (k + 1)`` and ``capacity / k`` belong to size class ``k``, whose sequences hold exactly
    ``k`` pieces; only the last of the ``classes`` holds as many as fit. Packing is local, so partitions are processed
    independently without a shuffle. A document is split if it exceeds the capacity or would leave more than a ``slack``
    fraction of its slot empty. ``slack`` therefore bounds the padding, and a value of 1 splits only what is too long.

    Null or empty text produces only ``end_id``. Duplicate rows and null ids are packed normally, empty input returns no
    pieces, and columns other than ``doc_id`` and ``text`` are ignored. Pieces within a class are placed in row order,
    so use file-backed input to keep task retries deterministic. ``tokenizer_path`` is read on the driver.
    """
    if capacity < 1 or classes < 1 or not 0 <= slack <= 1:
        raise ValueError(
            "capacity and classes must be positive, and slack must be from 0 to 1"
        )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_and_split(rows: Iterator[tuple]) -> Iterator[Piece]:
        encoder = encoder_for(tokenizer_json.value)
        end_token = ids_to_bytes([end_id])
        for doc_id, text in rows:
            ids = encoder.encode(text) + end_token
            length = len(ids) // ID_BYTES
            yield from split_by_size_class(
                Piece(doc_id, 0, length, ids, length), capacity, classes, slack
            )

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() << 32
        for sequence_id, pieces in enumerate(
            pack_harmonic_bins(encode_and_split(rows), capacity, classes), first_id
        ):
            offset = 0
            for piece in pieces:
                yield *piece, sequence_id, offset
                offset += piece.length

    return map_rows(
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text")),
        pack,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate ``pack_documents`` pieces into ``sequence_id``, ``n_tokens`` and ``ids``, padded to ``capacity``."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, capacity * ID_BYTES, lit(ids_to_bytes([pad_id])))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def split_by_size_class(
    document: Piece, capacity: int, classes: int, slack: float
) -> Iterator[Piece]:
    """Split off full slots, largest first, until the remainder fits within ``slack`` or is in the last size class."""
    start = 0
    while remaining := document.length - start:
        size_class = capacity // remaining
        fits = (
            size_class >= classes
            or size_class > 0
            and remaining >= (1 - slack) * (capacity // size_class)
        )
        length = remaining if fits else capacity // (size_class + 1)
        yield document.part(start, start + length)
        start += length


def pack_harmonic_bins(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Fill one open bin per size class, then repack the bins left open so that at most one of them is partly filled."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    bin_tokens = Counter()
    for piece in pieces:
        size_class = min(capacity // piece.length, classes)
        if bin_tokens[size_class] + piece.length > capacity:
            del bin_tokens[size_class]
            yield open_bins.pop(size_class)
        open_bins[size_class].append(piece)
        bin_tokens[size_class] += piece.length
        if len(open_bins[size_class]) == size_class < classes:
            del bin_tokens[size_class]
            yield open_bins.pop(size_class)
    yield from _fill_bins_with_splitting(
        [piece for size_class in sorted(open_bins) for piece in open_bins[size_class]],
        capacity,
    )


def _fill_bins_with_splitting(
    pieces: list[Piece], capacity: int
) -> Iterator[list[Piece]]:
    """Fill bins to capacity in order, splitting any piece that overflows."""
    current_bin, remaining = [], capacity
    for piece in pieces:
        if piece.length >= remaining:
            yield [*current_bin, piece.part(0, remaining)]
            piece = piece.part(remaining, piece.length)
            current_bin = []
            remaining = capacity
        if piece.length:
            current_bin.append(piece)
            remaining -= piece.length
    if current_bin:
        yield current_bin

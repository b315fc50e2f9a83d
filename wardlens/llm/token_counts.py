"""Count SentencePiece byte-pair encoding (BPE) tokens without building the token sequence."""

import re
from collections.abc import Iterable
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from wardlens.llm.tasks import WordCache, map_values

_SPACE_MARK = "▁"
_WORD_START = re.compile(r" (?<=[^ ] )")

# Detects unsupported models, whose token counts differ on whitespace, compatibility characters and rare scripts.
_PROBE_TEXT = (
    "  Ｆull-width ﬁne   print,\ttabs\r\nand <s> 12345 unbelievably 𓀀 naïve words  "
)


def count_tokens(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of ``text``, excluding BOS and EOS tokens.

    ``model_file`` is read on the driver. It must contain a BPE model with byte fallback and no normalisation; other
    models are rejected. Null and empty texts have zero tokens, and strings like ``<s>`` are treated as plain text.
    Texts are never truncated, duplicate rows are preserved, and empty input returns no rows.
    An existing ``n_tokens`` column is overwritten; other columns pass through unchanged.
    """
    counter = docs_df.sparkSession.sparkContext.broadcast(
        MergeCounter.from_model(model_file)
    )
    counts = map_values(
        docs_df.sparkSession,
        lambda texts: list(map(counter.value.count, texts)),
        col("text"),
        "long",
    )
    return docs_df.withColumn("n_tokens", counts)


class MergeCounter:
    """Counts tokens as the number of initial symbols minus the number of BPE merges."""

    def __init__(self, scores: dict[str, float]):
        """``scores`` maps vocabulary pieces, written with plain spaces, to their scores. Higher scores merge first."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
        }
        self.ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self.pair_ranks = {
            tuple(piece): rank for piece, rank in self.ranks.items() if len(piece) == 2
        }
        self.alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        if any(
            _WORD_START.search(piece) or not self.alphabet.issuperset(piece)
            for piece in scores
        ):
            raise ValueError(
                "pieces must consist of known characters and must not span words"
            )
        self.run_pattern = _build_pretokenizer_pattern(scores)

    @classmethod
    def from_model(cls, model_file: str) -> "MergeCounter":
        """Load a SentencePiece model and validate on a probe text that it only applies BPE merges."""
        model = SentencePieceProcessor(model_file=str(model_file))
        scores = {
            model.id_to_piece(token_id).replace(_SPACE_MARK, " "): model.get_score(
                token_id
            )
            for token_id in range(model.vocab_size())
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            )
        }
        if cls(scores).count(_PROBE_TEXT) != len(model.encode(_PROBE_TEXT)):
            raise ValueError(
                f"{model_file} is not a byte-pair model with byte fallback and no normalisation"
            )
        return cls(scores)

    def count(self, text: str | None) -> int:
        """Count tokens by pre-tokenizing ``text`` into runs that no merge can cross and caching each run's count.

        A word's merges are therefore computed once, regardless of trailing punctuation, digits or line breaks.
        """
        if not text:
            return 0
        return sum(
            map(
                self._run_counts.__getitem__,
                self.run_pattern.findall(" " + text.replace(_SPACE_MARK, " ")),
            )
        )

    @cached_property
    def _run_counts(self) -> WordCache:
        return WordCache(lambda run: self._symbols(run) - self._merges(run))

    def _symbols(self, run: str) -> int:
        """Count initial symbols: one per in-vocabulary character, otherwise one per byte. Fallback bytes never merge."""
        if self.alphabet.issuperset(run):
            return len(run)
        return sum(
            1 if character in self.alphabet else len(character.encode())
            for character in run
        )

    def _merges(self, run: str) -> int:
        """Count BPE merges by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

        Symbols form a doubly linked list indexed by start offset. ``ranks`` holds the rank of merging each symbol with
        the next. Stale heap entries are deleted lazily: they are skipped when their rank no longer matches ``ranks``.
        """
        get_rank, run_length = self.ranks.get, len(run)
        ranks = [*map(self.pair_ranks.get, pairwise(run)), None]
        heap = [(rank, left) for left, rank in enumerate(ranks) if rank]
        heapify(heap)
        prev_pos = list(range(-1, run_length + 1))
        next_pos = prev_pos[2:]
        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            end = next_pos[left] = next_pos[right]
            prev_pos[end] = left
            ranks[left] = ranks[right] = 0
            num_merges += 1
            if left:
                start = prev_pos[left]
                rank = ranks[start] = get_rank(run[start:end], 0)
                if rank:
                    heappush(heap, (rank, start))
            if end < run_length:
                rank = ranks[left] = get_rank(run[left : next_pos[end]], 0)
                if rank:
                    heappush(heap, (rank, left))
        return num_merges


def _build_pretokenizer_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex matching optional spaces, then a run from one connected component or a single isolated character.

    Characters are connected if they are adjacent in any vocabulary piece, so no merge can span two components.
    """
    components: list[set[str]] = []
    for pair in sorted(
        {pair for piece in pieces for pair in pairwise(piece.lstrip(" "))}
    ):
        overlapping = [
            component for component in components if not component.isdisjoint(pair)
        ]
        components = [
            component for component in components if component.isdisjoint(pair)
        ] + [set(pair).union(*overlapping)]
    char_classes = [
        "".join(sorted(component))
        for component in sorted(components, key=len, reverse=True)
    ]
    return re.compile(
        "|".join([*(f" *+[{re.escape(chars)}]++" for chars in char_classes), " *."]),
        re.DOTALL,
    )

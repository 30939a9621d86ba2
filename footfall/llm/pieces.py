"""SentencePiece encoding and decoding, with a streaming Viterbi search for the segmentation.

In a unigram vocabulary, a path's weight is the sum of its pieces' scores. In a byte-pair encoding (BPE) vocabulary, the
scores are merge ranks and cannot be summed meaningfully. Instead, a transition is allowed only if re-encoding the two
adjacent pieces' concatenated text gives the same two pieces, since the only path made of such transitions is the BPE
segmentation (Berglund and van der Merwe, NCMA 2023). In both cases the ids match those expected by a model trained on
the vocabulary.
"""

from __future__ import annotations

import functools
import itertools
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, struct
from sentencepiece import SentencePieceProcessor

from footfall.llm import workers
from footfall.llm.rows import sanitize_text, with_struct_fields
from footfall.llm.segments import SegmentCache, split_segments, to_string_list

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

MAX_CACHED_STEPS = 1 << 20


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each full `text`, adding `ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    `model_file` is a SentencePiece model that supplies the vocabulary and normalization rules. User-defined symbols get
    no precedence. The round trip fails if normalization is lossy, as it is for a literal `SPACE_MARK`. A null text is
    treated as empty and has no ids. Rows are encoded independently, including duplicates, and no shuffle is needed.
    Other columns pass through unless they share a name with an output column.
    """
    codec = workers.WorkerModel(
        docs.sparkSession, _Codec, workers.read_tokenizer_file(model_file)
    )
    encoded = codec.apply(
        _Codec.encode,
        sanitize_text(),
        "ids array<int>, n_tokens long, round_trip boolean",
    )
    return with_struct_fields(docs, encoded)


def decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column.

    A null `ids` array decodes to an empty string. Null elements and control ids are skipped, out-of-vocabulary ids are
    treated as unknown, and invalid UTF-8 bytes become U+FFFD. Other columns pass through.
    """
    codec = workers.WorkerModel(
        docs.sparkSession, _Codec, workers.read_tokenizer_file(model_file)
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    return with_struct_fields(
        docs, struct(arrow_udf(decode_batch, "string")(ids).alias("text"))
    )


class Segmenter:
    """Finds the best segmentation of a character stream. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], merge_ranks: bool):
        self._scores = scores
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        self._prefixes = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._weight = self._merge_weight if merge_ranks else self._unigram_weight
        self._merges = _LazyDict(self._find_merges)
        self._endings = _LazyDict(self._find_endings)
        self._weights = _LazyDict(
            lambda piece: _LazyDict(functools.partial(self._find_weight, piece=piece))
        )
        self._remembered = 0

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece once no further input can change it.

        For each boundary since the last commit, `best_scores` holds the weight of the best path to it and `last_pieces`
        holds that path's last piece. Only boundaries within the maximum piece length of the end can still be extended,
        so the common prefix of their paths is final.
        """
        best_scores = [0.0]
        last_pieces = [""]
        suffix = ""
        next_check = 2 * self._longest
        for character in characters:
            suffix, candidates = self._endings[suffix + character]
            best_score, best_piece = -math.inf, character
            for offset, piece, transition_weights in candidates:
                score = best_scores[offset] + transition_weights[last_pieces[offset]]
                if score > best_score:
                    best_score, best_piece = score, piece
                    # Weights are never positive, so zero is already the maximum.
                    if score == 0.0:
                        break
            best_scores.append(best_score)
            last_pieces.append(best_piece)
            if len(last_pieces) > next_check:
                common_boundary = _find_common_boundary(last_pieces, len(suffix))
                yield from _path(last_pieces, common_boundary)
                del best_scores[:common_boundary], last_pieces[:common_boundary]
                next_check = len(last_pieces) + max(len(last_pieces), self._longest)
        yield from _path(last_pieces, len(last_pieces) - 1)

    def _find_endings(self, text: str) -> tuple[str, tuple]:
        """Return the longest suffix of `text` that is a prefix of a piece, and the pieces that `text` ends with."""
        self._make_room()
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = (
            sys.intern(suffix)
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        )
        candidates = tuple(
            (-len(piece), piece, self._weights[piece]) for piece in pieces
        )
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _find_weight(self, prev_piece: str, piece: str) -> float:
        self._make_room()
        return self._weight(prev_piece, piece)

    def _make_room(self) -> None:
        self._remembered = (self._remembered + 1) % MAX_CACHED_STEPS
        if not self._remembered:
            self._endings.clear()
            self._weights.clear()

    def _unigram_weight(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown)

    def _merge_weight(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE allows `piece` to follow `prev_piece`, otherwise -inf.

        Replays both pieces' merges in priority order to check whether a merge across their boundary would apply first.
        """
        if self._merges[piece][-1][0] != piece:
            return -math.inf
        if not prev_piece:
            return 0.0
        left_merges = iter(self._merges[prev_piece])
        right_merges = iter(self._merges[piece])
        (_, left, left_rank), (right, _, right_rank) = next(left_merges), next(
            right_merges
        )
        while (
            cross_rank := self._scores.get(left + right, -math.inf)
        ) <= left_rank or cross_rank < right_rank:
            if left_rank == right_rank == -math.inf:
                return 0.0
            if left_rank >= right_rank:
                _, left, left_rank = next(left_merges)
            else:
                right, _, right_rank = next(right_merges)
        return -math.inf

    def _find_merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on a piece's characters and return (first symbol, last symbol, next merge rank) for each stage."""
        symbols, stages = list(piece), []
        while True:
            ranks = [
                self._scores.get(left + right, -math.inf)
                for left, right in itertools.pairwise(symbols)
            ]
            rank = max(ranks, default=-math.inf)
            stages.append((symbols[0], symbols[-1], rank))
            if rank == -math.inf:
                return stages
            index = ranks.index(rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class _LazyDict(dict):
    """A dict that computes and caches missing values. A key lookup is much cheaper than calling a cached function."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


def _find_common_boundary(last_pieces: list[str], lookback: int) -> int:
    """Return the latest boundary shared by the paths to the end and to the `lookback` boundaries before it."""
    heads = set(range(len(last_pieces) - 1 - lookback, len(last_pieces)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(last_pieces[latest]))
    return heads.pop()


def _path(last_pieces: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(last_pieces[boundary])
        boundary -= len(last_pieces[boundary])
    return pieces[::-1]


class _Codec:
    """Encodes and decodes Arrow arrays with a SentencePiece vocabulary.

    If no piece crosses a word boundary, all paths converge there, so each distinct word is segmented once and cached.
    """

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif (
                processor.is_control(token_id)
                or processor.is_unknown(token_id)
                or processor.is_unused(token_id)
            ):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                self._ids[piece] = token_id
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces)
        self._prefix = self._normalize("a").removesuffix("a").encode()

        scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._segmenter = Segmenter(
            scores, merge_ranks=all(score.is_integer() for score in scores.values())
        )
        self._search = self._search_each
        for at_stops in (False, True):
            if len(split_segments(pa.array(list(scores)), at_stops)[1]) == len(scores):
                self._search = functools.partial(
                    SegmentCache(self._search_each).joined, at_stops=at_stops
                )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        ids = self._search(
            pa.array(map(self._normalize, to_string_list(texts)), pa.string())
        )
        lengths = ids.value_lengths().cast(pa.int64())
        round_trip = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, lengths, round_trip], ["ids", "n_tokens", "round_trip"]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.values.to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._surfaces.take(flat_ids)), b""
        )
        texts = (
            text.removeprefix(self._prefix).decode(errors="replace")
            for text in to_string_list(joined)
        )
        return pa.array(texts, pa.string())

    def _normalize(self, text: str) -> str:
        return self._model.normalize(text).replace(SPACE_MARK, " ")

    def _search_each(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for text in to_string_list(texts):
            for piece in self._segmenter.segment(text):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(self._spell_out(piece))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )

    def _spell_out(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._model.unk_id()]
        )

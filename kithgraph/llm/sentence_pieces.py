"""SentencePiece encoding and decoding, using an Aho-Corasick automaton and Viterbi search.

The automaton reads each character once. Its output links list the pieces that end at that
position, and each match relaxes the best segmentation score up to there.

This is sufficient for a unigram model. A BPE model's scores are merge ranks, which cannot be
meaningfully summed, so its lattice adds a transition constraint: a piece may follow another only
if applying the merges to their concatenation reproduces the same two pieces. Exactly one
segmentation satisfies this at every position, and it is the BPE segmentation (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). For both model types, the ids match those of the
SentencePiece library.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kithgraph.llm.batches import make_arrow_udf, sanitize_text
from kithgraph.llm.vocabulary import SentencePieceVocabulary, WordEncoder

_PAIR_CACHE_SIZE = 500_000
# Lattice sentinel for the start of a text, or for a character that no piece matches.
_NO_PIECE = -1


class AhoCorasickAutomaton:
    """A trie of the pieces, with failure and output links. State 0 is the root.

    ``output[state]`` is the longest piece that ends at a state, as ``(id, length, link)``. The
    link points to the next shorter match, forming a linked list that ends in ``None``.
    """

    def __init__(self, pieces: Mapping[str, int]):
        self.moves: list[dict[str, int]] = [{}]
        terminals = {}
        for piece, piece_id in pieces.items():
            state = 0
            for character in piece:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
            terminals[state] = (piece_id, len(piece))

        self.failure = [0] * len(self.moves)
        self.output: list[tuple | None] = [None] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            link = self.output[self.failure[state]]
            self.output[state] = (
                (*terminals[state], link) if state in terminals else link
            )
            for character, child in self.moves[state].items():
                self.failure[child] = self.step(self.failure[state], character)
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state after reading ``character``."""
        while (next_state := self.moves[state].get(character)) is None and state:
            state = self.failure[state]
        return next_state or 0


class Segmenter:
    """Segments normalized strings into piece ids."""

    def __init__(self, vocabulary: SentencePieceVocabulary):
        self._automaton = AhoCorasickAutomaton(vocabulary.pieces)
        self._scores = vocabulary.scores
        self._byte_ids = vocabulary.byte_ids
        self._by_merges = not vocabulary.is_unigram()
        self._ranks = {piece: self._scores[i] for piece, i in vocabulary.pieces.items()}
        self._names = {i: piece for piece, i in vocabulary.pieces.items()}
        self._unknown_score = min(self._scores) - 10
        self._allowed: dict[int, bool] = {}

    def __call__(self, words: list[str]) -> Iterator[list[int]]:
        if len(self._allowed) > _PAIR_CACHE_SIZE:
            self._allowed.clear()
        return map(self._viterbi, words)

    def _viterbi(self, word: str) -> list[int]:
        step = self._automaton.step
        output = self._automaton.output
        scores = self._scores
        is_allowed = self._allowed
        is_bpe = self._by_merges
        path_scores = [0.0]
        backpointers = [_NO_PIECE]
        state = 0
        for character in word:
            state = step(state, character)
            best_score = -math.inf
            best_id = _NO_PIECE
            match = output[state]
            while match:
                piece_id, length, match = match
                if (score := path_scores[-length] + scores[piece_id]) < best_score:
                    continue
                if is_bpe:
                    pair_key = backpointers[-length] << 32 | piece_id
                    if pair_key not in is_allowed:
                        is_allowed[pair_key] = self._merges_keep(
                            backpointers[-length], piece_id
                        )
                    if not is_allowed[pair_key]:
                        continue
                    match = None  # At most one piece is valid at this position.
                if score > best_score:
                    best_score, best_id = score, piece_id
            path_scores.append(
                best_score
                if best_id != _NO_PIECE
                else path_scores[-1] + self._unknown_score
            )
            backpointers.append(best_id)
        return self._trace_back(word, backpointers)

    def _trace_back(self, word: str, backpointers: list[int]) -> list[int]:
        ids, end = [], len(word)
        while end:
            if backpointers[end] == _NO_PIECE:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                ids.append(backpointers[end])
                end -= len(self._names[backpointers[end]])
        return ids[::-1]

    def _merges_keep(self, previous_id: int, piece_id: int) -> bool:
        """Check whether BPE-merging the characters of two pieces reproduces the same pieces."""
        pieces = [self._names[i] for i in (previous_id, piece_id) if i != _NO_PIECE]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            ranks = [
                self._ranks.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_rank := max(ranks)) == -math.inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pieces


class PieceCodec:
    """Encodes batches of texts and checks that they round-trip losslessly."""

    def __init__(self, vocabulary: SentencePieceVocabulary):
        self._vocabulary = vocabulary
        self._encode_words = WordEncoder(Segmenter(vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._encode_words(self._vocabulary.pre_tokens(texts))

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``ids`` of each text and whether decoding them is ``lossless``."""
        ids = self.encode(texts)
        lossless = pc.equal(self._vocabulary.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])


def encode_pieces(docs: DataFrame, vocabulary: SentencePieceVocabulary) -> DataFrame:
    """Return ``doc_id, ids, lossless`` for every row, in a single scan with no shuffle.

    The ids are decoded in the same pass, and ``lossless`` is true if that reproduces the text. It
    is false if normalization changes the text, or the text contains the whitespace marker U+2581.

    Texts are never truncated, and a null or empty text has no ids. Ties between segmentations are
    broken in favour of the longer last piece. Duplicate rows and rows with null ids are preserved,
    other columns are ignored, and an empty input gives an empty result.
    """
    return_type = "struct<ids: array<int>, lossless: boolean>"
    round_trip_udf = make_arrow_udf(
        docs.sparkSession, PieceCodec(vocabulary).round_trip, return_type
    )
    return docs.select("doc_id", round_trip_udf(sanitize_text()).alias("trip")).select(
        "doc_id", "trip.*"
    )


def decode_pieces(encoded: DataFrame, vocabulary: SentencePieceVocabulary) -> DataFrame:
    """Decode each ``doc_id, ids`` row to ``doc_id, text``.

    Null lists, null ids and control ids produce no text, and invalid UTF-8 bytes become U+FFFD.
    An out-of-vocabulary id fails the job.
    """
    decode_udf = make_arrow_udf(encoded.sparkSession, vocabulary.decode, "string")
    return encoded.select("doc_id", decode_udf("ids").alias("text"))

"""SentencePiece ids of texts, their best segmentations, and decoding back.

The ids are those of the vocabulary's own library. Beside them stand the two best
segmentations and their scores, which tell how clear the choice of pieces is and
serve as other readings of the same text. For this, each word of a text (with the blanks before it) is a
lattice of vocabulary pieces. A forward Viterbi pass finds the best score from the
word's start to every position. Those scores are exact estimates of what is left for
an A-star search that walks backward from the word's end, so it yields segmentations
from the best down and never opens a path that it doesn't need. No piece spans two
words, so the best segmentation of a text joins the best ones of its words, and its
runner-up changes the one word that loses least.

Unigram models store log-probabilities. Models built by merging store merge
ranks instead; a piece of rank ``r`` then counts as Zipf's law has it,
``-log(r + 2)``. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.llm.text import whole_text

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
REMEMBERED_WORDS = 400_000
HELD_WORDS = 30_000  # split at a time, so that their new words are segmented together
EQUAL = 9  # decimals at which scores count as equal, whatever the order of their sums


class PieceLattice:
    """A SentencePiece vocabulary with N-best search."""

    def __init__(self, path: str, n_best: int = 2):
        from sentencepiece import SentencePieceProcessor

        self.model, self.n_best, self.words = SentencePieceProcessor(model_file=path), n_best, {}
        usable = [i for i in range(self.model.vocab_size()) if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        scores = {i: self.model.get_score(i) for i in usable}
        if all(score == int(score) for score in scores.values()):
            scores = {i: -math.log(2 + min(-score, len(scores))) for i, score in scores.items()}
        self.pieces = {self.model.id_to_piece(i): (i, score) for i, score in scores.items()}
        self.longest = max(map(len, self.pieces))
        # Pieces and the stretches that a longer piece starts with.
        self.begins = dict.fromkeys(piece[:i] for piece in self.pieces for i in range(1, len(piece))) | self.pieces
        self.unknown = min(scores.values()) - 10
        self.levels = list(self._levels())
        self.byte_pieces = np.array([self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per length the stretches that pieces start with, sorted by the number of the stretch before and the last
        character, their scores (minus infinity for those that are no piece) and their ids."""
        numbers = {"": 0}
        for length in range(1, self.longest + 1):
            keys = {stretch: numbers[stretch[:-1]] << 21 | ord(stretch[-1]) for stretch in self.begins if len(stretch) == length}
            ordered = sorted(keys, key=keys.get)
            numbers = {stretch: i for i, stretch in enumerate(ordered)}
            yield (np.array([keys[stretch] for stretch in ordered]),
                   np.array([self.begins[stretch][1] if self.begins[stretch] else -math.inf for stretch in ordered]),
                   np.array([self.begins[stretch][0] if self.begins[stretch] else -1 for stretch in ordered], np.int32))

    def _bytes(self, char: str) -> tuple[int, ...]:
        return tuple(self.byte_pieces[list(char.encode())].tolist())

    def best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of one word, as ``(score, piece ids)`` from the best down."""
        size, begins = len(word), self.begins
        forward, arriving = [0.0] + [-math.inf] * size, [[] for _ in range(size + 1)]
        for start in range(size):
            reached = forward[start]
            if word[start] not in self.pieces:
                arriving[start + 1].append((reached + self.unknown, start, None, self.unknown))
                forward[start + 1] = max(forward[start + 1], reached + self.unknown)
            for end in range(start + 1, size + 1):
                stretch = word[start:end]
                if stretch not in begins:
                    break
                found = begins[stretch]
                if found:
                    total = reached + found[1]
                    arriving[end].append((total, start, found[0], found[1]))
                    if total > forward[end]:
                        forward[end] = total
        # An entry stands for a path back from the word's end and its next edge, best edges first. Of equally good
        # entries the one opened last goes first, so a path is finished before others are begun.
        out, turn = [], 0
        queue = [(round(-forward[size], EQUAL), 0, size, 0, 0.0, None)] if size else []
        while queue and len(out) < n:
            _, _, at, rank, behind, path = heapq.heappop(queue)
            edges = arriving[at]
            if rank == 0:
                edges.sort(reverse=True)
            if rank + 1 < len(edges):
                turn -= 1
                heapq.heappush(queue, (round(-edges[rank + 1][0] - behind, EQUAL), turn, at, rank + 1, behind, path))
            _, start, piece, score = edges[rank]
            behind, path = behind + score, (start, piece, path)
            if start == 0:
                out.append((behind, self._ids(word, path)))
            else:
                turn -= 1
                heapq.heappush(queue, (round(-forward[start] - behind, EQUAL), turn, start, 0, behind, path))
        return out

    def _ids(self, word: str, path: tuple | None) -> tuple[int, ...]:
        ids: list[int] = []
        while path:
            start, piece, path = path
            ids += (piece,) if piece is not None else self._bytes(word[start])
        return tuple(ids)

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, score and id of every piece in a row of characters, of which ``left`` stand to the end of the word.

        A character without a piece has the id -1.
        """
        at, states, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for length, (keys, scores, ids) in enumerate(self.levels, 1):
            inside = left[at] >= length
            at, wanted = at[inside], states[inside] << 21 | codes[at[inside] + length - 1]
            states = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            begun = keys[states] == wanted
            at, states = at[begun], states[begun]
            score = scores[states]
            whole = score > -math.inf
            if length == 1:
                strange = np.ones(len(codes), bool)
                strange[at[whole]] = False
                strange = np.flatnonzero(strange)
                found.append((strange, np.ones(len(strange), np.int64), np.full(len(strange), self.unknown),
                              np.full(len(strange), -1, np.int32)))
            found.append((at[whole], np.full(np.count_nonzero(whole), length), score[whole], ids[states[whole]]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def two_best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best score of each word, and what its second-best segmentation loses (infinite without one)."""
        return self.best_paths(words)[:2]

    def best_paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """:meth:`two_best`, and the piece ids of the best segmentations, packed.

        The search of :meth:`best` for all words at once, up to its first complete path.
        Its estimates are exact, so the best entry still in the queue then has the
        score of the second path. :meth:`best` walks that one where it is wanted.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        start, length, score, piece = self._edges(codes, ends[owner] - np.arange(len(codes)))
        # A word has a node before each character and one at its end.
        source = start + owner[start]
        target = source + length
        depth = start + length - (ends - sizes)[owner[start]]
        # By depth, node and length; no two edges share all three.
        order = np.argsort((depth * (len(codes) + len(words)) + target) * (self.longest + 1) + length)
        source, target, score, piece, depth = source[order], target[order], score[order], piece[order], depth[order]
        groups = np.flatnonzero(np.diff(target, prepend=-1))
        forward = np.zeros(len(codes) + len(words))
        steps = np.searchsorted(depth, np.arange(1, sizes.max(initial=0) + 2))
        group_steps = np.searchsorted(groups, steps)
        for i in range(len(steps) - 1):
            low, high = steps[i], steps[i + 1]
            own = groups[group_steps[i]:group_steps[i + 1]]
            forward[target[own]] = np.maximum.reduceat(forward[source[low:high]] + score[low:high], own - low)
        # Of each node's edges the first best one leads back; the next best tells what turning off there loses.
        loss = forward[target] - (forward[source] + score)
        best = np.flatnonzero(loss == 0)
        best = best[np.flatnonzero(np.diff(target[best], prepend=-1))]
        loss[best] = math.inf
        back, turn_off = np.zeros(len(forward), np.int64), np.full(len(forward), math.inf)
        back[target[best]] = best
        turn_off[target[groups]] = np.minimum.reduceat(loss, groups)
        last = ends + np.arange(len(words))
        first, least, walking, path = last - sizes, np.full(len(words), math.inf), np.flatnonzero(sizes), [np.zeros(0, np.int64)]
        at = last[walking]
        while len(walking):
            least[walking] = np.minimum(least[walking], turn_off[at])
            path.append(back[at])
            at = source[path[-1]]
            inside = at > first[walking]
            walking, at = walking[inside], at[inside]
        path = np.concatenate(path)
        path = path[np.argsort(source[path])]
        return forward[last], least, self._packed(source[path], piece[path], codes, first)

    def _packed(self, nodes: np.ndarray, ids: np.ndarray, codes: np.ndarray, first: np.ndarray) -> list[bytes]:
        """The ids of pieces that start at ``nodes``, packed by word; byte pieces for a character without one."""
        word = np.searchsorted(first, nodes, "right") - 1
        char = codes[nodes - word]
        strange = ids < 0
        sizes = np.where(strange, 1 + (char >= 0x80) + (char >= 0x800) + (char >= 0x10000), 1)
        spelled = char[strange].astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        ids = np.repeat(ids, sizes)
        ids[np.repeat(strange, sizes)] = self.byte_pieces[np.frombuffer(spelled, np.uint8)]
        packed, ends = ids.tobytes(), (4 * np.cumsum(np.bincount(word, sizes, len(first)))).astype(np.int64).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, texts: list[list[str]]) -> None:
        """Remember each word's ids, the score of its best segmentation, what the second-best loses, and the ids of the best."""
        words = set().union(*texts)
        new = [word for word in words if word not in self.words]
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            new = list(words)
        if not new:
            return
        # The library puts a blank before every text, but an empty one.
        ids = self.model.encode([word[1:].replace(BLANK, " ") for word in new], num_threads=1)
        packed = [array("i", own).tobytes() for own in ids]
        scores, losses, best = self.best_paths(new)
        self.words.update(zip(new, zip(packed, scores.tolist(), losses.tolist(), best, strict=True), strict=True))
        if BLANK in new:
            self.words[BLANK] = (array("i", [self.model.piece_to_id(BLANK)]).tobytes(), *self.words[BLANK][1:])

    def _second(self, word: str, best: bytes) -> bytes:
        """The ids of the best segmentation after ``best``; of equally good ones the search may name either first."""
        found = [array("i", ids).tobytes() for _, ids in self.best(word, 2)]
        return found[0] if found[0] != best else found[1]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, float, float | None, bytes, bytes | None]]:
        """Of each text the piece ids, and the scores and packed ids of its two best segmentations.

        No piece spans two words, so the ids of a text are those of its words, and
        every different word is segmented once.
        """
        held, size = [], 0
        for number, text in enumerate(texts, 1):
            held.append(WORD.findall(self.model.normalize(text)))
            size += len(held[-1])
            if size < HELD_WORDS and number < len(texts):
                continue
            self._learn(held)
            for words in held:
                ids, scores, losses, best = zip(*map(self.words.__getitem__, words), strict=True) if words else ((), (), (), ())
                total, least = sum(scores), min(losses, default=math.inf)
                pieces, whole = np.frombuffer(b"".join(ids), np.int32), b"".join(best)
                if least == math.inf:
                    yield pieces, total, None, whole, None
                else:
                    at = losses.index(least)
                    yield (pieces, total, total - least, whole,
                           b"".join((*best[:at], self._second(words[at], best[at]), *best[at + 1:])))
            held, size = [], 0

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts that the pieces spell."""
        return self.model.decode(ids) if ids else []


_lattices: dict[str, PieceLattice] = {}


def lattice(path: str | None = None) -> PieceLattice:
    """The vocabulary at ``path``, loaded once per process; by default the one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    if path not in _lattices:
        _lattices[path] = PieceLattice(path)
    return _lattices[path]


def encoded_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   vocabulary: str | None = None) -> DataFrame:
    """Every text as piece ids, one row per input row.

    Returns ``id``, ``pieces`` (the library's ids), ``n_pieces``, ``score`` and
    ``next_score`` of the two best segmentations, their ids ``best_pieces`` and
    ``next_pieces``, packed as 32-bit numbers (null, like the second score, if there is only one), and
    ``round_trip``, which says whether decoding gives back the text. Null texts count as empty and
    have no pieces.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lattice(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            pieces, scores, following, best, other = zip(*table.encode(texts), strict=True) if texts else ((), (), (), (), ())
            sizes = np.array([len(ids) for ids in pieces], np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *pieces]))),
                pa.array(sizes),
                pa.array(scores, pa.float64()),
                pa.array(following, pa.float64()),
                pa.array(best, pa.binary()),
                pa.array(other, pa.binary()),
                pa.array([table.decode([ids.tolist()])[0] == text for ids, text in zip(pieces, texts, strict=True)], pa.bool_()),
            ], ["id", "pieces", "n_pieces", "score", "next_score", "best_pieces", "next_pieces", "round_trip"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), whole_text(text_col).alias("text"))
            .mapInArrow(encode, "id bigint, pieces array<int>, n_pieces bigint, score double, next_score double, "
                                "best_pieces binary, next_pieces binary, round_trip boolean"))


def decoded_texts(encoded: DataFrame, id_col: str = "id", pieces_col: str = "pieces",
                  vocabulary: str | None = None) -> DataFrame:
    """``id`` and ``text`` of rows of piece ids, listed or packed; null pieces give an empty text."""
    listed = lambda ids: np.frombuffer(ids, np.int32).tolist() if isinstance(ids, bytes) else ids or []

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lattice(vocabulary)
        for batch in batches:
            texts = table.decode([listed(ids) for ids in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return (encoded.select(F.col(id_col).cast("bigint").alias("id"), F.col(pieces_col).alias("pieces"))
            .mapInArrow(decode, "id bigint, text string"))

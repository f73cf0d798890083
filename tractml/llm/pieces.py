"""SentencePiece encoding and decoding with exact N-best segmentation.

A text is a lattice of vocabulary pieces. A forward pass gives the best score of every
prefix; these scores are exact estimates of what is left for a search from the end
backwards (A*), which therefore finds the best segmentations in order and never follows
a path it does not need. The next best segmentations of a text serve to vary its pieces
in training.
"""

from __future__ import annotations

import re
from functools import cached_property
from heapq import heappop, heappush, nsmallest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tractml.llm.words import mix, powers_to

SPACE = "▁"
#: Texts are cut before spaces and around line ends, which pieces do not cross.
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+")
#: Segments whose best segmentation a worker keeps; when they are reached it starts anew.
KEPT_SEGMENTS = 200_000
#: Longer segments are searched one at a time.
LONG_SEGMENT = 64
#: Segmentations that are found of each text.
N_BEST = 2
#: Paths that a search keeps waiting; when there are more, those it can't need are dropped.
MOST_WAITING = 10_000
UNREACHED = float("-inf")
#: What the place of a piece among all merges counts against one piece more. A power of
#: two: sums of such scores are exact for segments of up to 2**17 pieces.
MERGE_STEP = 2.0 ** -33


def substring_hashes(text: str):
    """A function that hashes the substrings between given starts and ends."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    powers = powers_to(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers[0, :len(codes)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * powers[1, start])


class PieceModel:
    """Pieces and scores of a SentencePiece model, given as the bytes of its file.

    A unigram vocabulary scores pieces by their log-probability. One made by merging pairs
    only tells the order of its merges, which says nothing about a sum. There the fewest
    pieces win, and of equally many those merged earlier; every score is close to minus
    the number of pieces.

    Characters outside the vocabulary are spelled in byte pieces, so every text can be
    encoded, and decoding gives it back exactly.
    """

    def __init__(self, model: bytes):
        self.model = model
        # By segment: ids of the best segmentation, by how much the next one scores less, and
        # the best ones where more than the first was needed.
        self._best: dict[str, bytes] = {}
        self._losses: dict[str, float] = {}
        self._ranks: dict[tuple[str, int], list[tuple[float, bytes]]] = {}

    @cached_property
    def _tables(self):
        model = SentencePieceProcessor(model_proto=self.model)
        scores, texts, spelling = {}, [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                spelling[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                scores[piece] = (model.get_score(i), i)
                texts.append(piece.replace(SPACE, " ").encode())
        if all(s == int(s) for s, _ in scores.values()):  # places of merges, not logarithms
            order = sorted(scores, key=lambda p: (-scores[p][0], scores[p][1]))
            place = {p: i for i, p in enumerate(order)}
            scores = {p: (-1.0 - place[p] * MERGE_STEP, i) for p, (_, i) in scores.items()}
        # Spelling a character must lose to any piece.
        spelled = 2 * min((s for s, _ in scores.values()), default=0.0) - 1
        segment = SEGMENT if all(map(SEGMENT.fullmatch, scores)) else re.compile("(?s).+")
        return scores, texts, spelling, spelled, max(map(len, scores), default=1), segment

    def n_best(self, text: str, n: int = 1) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a text with ``SPACE`` for spaces.

        Returns (score, piece ids), best first; fewer if there are not so many.
        """
        scores, _, spelling, spelled, longest, _ = self._tables
        size = len(text)
        forward = [0.0] + [UNREACHED] * size
        edges: list[list[tuple]] = [[] for _ in range(size + 1)]
        for end in range(1, size + 1):
            best, into = UNREACHED, edges[end]
            for start in range(end - longest if end > longest else 0, end):
                if piece := scores.get(text[start:end]):
                    total = forward[start] + piece[0]
                    into.append((total, start, piece[0], piece[1]))
                    if total > best:
                        best = total
            if text[end - 1] not in scores:
                into.append((forward[end - 1] + spelled, end - 1, spelled, text[end - 1]))
                best = max(best, forward[end - 1] + spelled)
            forward[end] = best

        found: list[tuple[float, list[int]]] = []
        waiting: list[tuple] = [(-forward[size], 0, size, 0.0, None)]
        pushed = 0
        while waiting and len(found) < n:
            _, _, at, score, path = heappop(waiting)
            while at:  # the best way on costs nothing more; the others wait
                ahead = max(edges[at], key=itemgetter(0))
                if n > 1:
                    for edge in edges[at]:
                        if edge is not ahead:
                            pushed += 1
                            heappush(waiting, (-(edge[0] + score), pushed, edge[1], score + edge[2], (edge[3], path)))
                    if len(waiting) > MOST_WAITING:  # each leads to one segmentation
                        waiting = nsmallest(n, waiting)
                at, score, path = ahead[1], score + ahead[2], (ahead[3], path)
            ids: list[int] = []
            while path:
                piece, path = path
                ids += [spelling[b] for b in piece.encode()] if isinstance(piece, str) else [piece]
            found.append((score, ids))
        return found

    @cached_property
    def _by_hash(self):
        """Hashes of the pieces in order, their scores and ids, and a quick first test."""
        scores = self._tables[0]
        hashes = np.array([substring_hashes(p)(np.array([0]), np.array([len(p)]))[0] for p in scores])
        order = np.argsort(hashes)
        score, piece = (np.array(x) for x in zip(*scores.values()))
        known = np.zeros(1 << 20, dtype=bool)
        known[hashes >> np.uint64(44)] = True
        return hashes[order], score[order], piece[order].astype(np.int32), known

    def best_of(self, segments: list[str]) -> dict[str, bytes]:
        """``n_best(segment, 1)`` of many short strings at once, ids as int32 bytes."""
        return self._best_and_losses(segments)[0]

    def _best_and_losses(self, segments: list[str]) -> tuple[dict[str, bytes], dict[str, float]]:
        """For many short strings, the best ids and how much less the next best ones score.

        The forward pass runs over all strings together, one end position and piece length
        at a time. With exact estimates the search from the end meets the best path first,
        so it only has to follow the edge that each forward score came from. The next best
        path leaves it by the best of the other edges into its places.
        """
        hashes, scores, pieces, known = self._by_hash
        longest = self._tables[4]
        segments = sorted(segments, key=len, reverse=True)
        sizes = np.array([len(s) for s in segments])
        begin = np.cumsum(sizes) - sizes
        hash_of = substring_hashes("".join(segments))
        total = int(sizes.sum())
        # Row i of these is about the prefix that ends with character i of the joined text.
        forward, back, into = np.full(total, UNREACHED), np.ones(total, np.int64), np.full(total, -1, np.int32)
        other = np.full(total, UNREACHED)
        for end in range(1, int(sizes[0]) + 1):
            first = begin[:np.searchsorted(-sizes, -end, side="right")]
            last = first + end
            best, second = forward[last - 1], other[last - 1]
            for length in range(1, min(end, longest) + 1):
                h = hash_of(last - length, last)
                at = np.flatnonzero(known[h >> np.uint64(44)])
                k = np.minimum(np.searchsorted(hashes, h[at]), len(hashes) - 1)
                found = hashes[k] == h[at]
                at, k = at[found], k[found]
                score = scores[k] + (forward[last[at] - length - 1] if end > length else 0)
                before = best[at]
                second[at] = np.maximum(second[at], np.minimum(score, before))
                better = score > before
                at, k = at[better], k[better]
                best[at] = score[better]
                back[last[at] - 1], into[last[at] - 1] = length, pieces[k]
            forward[last - 1], other[last - 1] = best, second
        used, at = np.zeros(total, dtype=bool), begin + sizes
        while len(at):
            used[at - 1] = True
            at, begin_of = at - back[at - 1], begin
            going = at > begin_of
            at, begin = at[going], begin_of[going]
        ids = into[used]
        ends = np.searchsorted(np.flatnonzero(used), np.cumsum(sizes))
        out = {s: ids[a:b].tobytes() for s, a, b in zip(segments, [0, *ends[:-1]], ends)}
        first, reached = np.cumsum(sizes) - sizes, np.isfinite(forward)
        less = np.subtract(forward, other, out=np.full(total, np.inf), where=used & reached)
        losses = dict(zip(segments, np.minimum.reduceat(less, first).tolist()))
        # Strings with characters outside the vocabulary are spelled one at a time.
        for i in np.flatnonzero(np.add.reduceat(~reached, first)):
            found = self._ranked(segments[i], 2)
            out[segments[i]], losses[segments[i]] = found[0][1], found[1][0] if len(found) > 1 else np.inf
        return out, losses

    def _ranked(self, segment: str, n: int) -> list[tuple[float, bytes]]:
        """``n_best`` as (how much less than the best it scores, ids as int32 bytes)."""
        found = self.n_best(segment, n)
        return [(found[0][0] - score, np.array(ids, dtype=np.int32).tobytes()) for score, ids in found]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the best segmentation of each text; an empty text has none."""
        return [ids for ids, _ in self.encode_n_best(texts, 1)]

    def encode_n_best(self, texts: list[str], n: int) -> list[tuple[np.ndarray, list[tuple[float, list[tuple]]]]]:
        """Ids of the best segmentation of each text, and what the ``n - 1`` next best change.

        Each of these is (how much less it scores, changes); a change (first, n, ids) puts
        other ids in the place of ``n`` ids from the one numbered ``first`` on.
        """
        split = self._tables[-1].findall
        segments = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        every = set().union(*segments)
        new = every.difference(self._best)
        if len(self._best) + len(new) > KEPT_SEGMENTS:
            self._best, self._losses, self._ranks, new = {}, {}, {}, every
        if short := [s for s in new if len(s) <= LONG_SEGMENT]:
            for kept, found in zip((self._best, self._losses), self._best_and_losses(short)):
                kept.update(found)
        best, losses = self._best, self._losses
        ranked = {s: self._ranked(s, n) for s in new if len(s) > LONG_SEGMENT}
        if ranked:
            best = best | {s: x[0][1] for s, x in ranked.items()}
            losses = losses | {s: x[1][0] if len(x) > 1 else np.inf for s, x in ranked.items()}
        out = []
        for x in segments:
            ids = [best[s] for s in x]
            out.append((np.frombuffer(b"".join(ids), dtype=np.int32),
                        self._next_best(x, ids, [losses[s] for s in x], ranked, n) if n > 1 and x else []))
        return out

    def _next_best(self, segments: list[str], best: list[bytes], losses: list[float],
                   ranked: dict[str, list[tuple[float, bytes]]], n: int) -> list[tuple[float, list[tuple]]]:
        """The next best segmentations of a text from those of its segments.

        They only differ from the best in the ``n - 1`` segments that lose least: whoever
        changes another one scores no more than each of these changed alone.
        """
        found: list[tuple[float, list[tuple]]] = [(0.0, [])]
        for i in np.argsort(losses, kind="stable")[:n - 1].tolist():
            if losses[i] == np.inf:
                break
            segment = segments[i]
            options = ranked.get(segment) or self._ranks.get((segment, n))
            if not options:
                options = self._ranks[segment, n] = self._ranked(segment, n)
            # Of equally good ones, another may come first than the one taken as the best.
            others = [x for x in options if x[1] != best[i]][:n - 1]
            first = sum(map(len, best[:i])) // 4
            found = nsmallest(n, found + [
                (loss + more, [*changes, (first, len(best[i]) // 4, np.frombuffer(ids, np.int32))])
                for loss, changes in found for more, ids in others], key=itemgetter(0))
        return found[1:]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were made from."""
        texts = self._tables[1]
        return b"".join([texts[i] for i in ids.tolist()]).decode(errors="replace")[1:]


NEXT_BEST = pa.list_(pa.struct({"loss": pa.float64(), "changes": pa.list_(pa.struct(
    {"first": pa.int32(), "n": pa.int32(), "ids": pa.list_(pa.int32())}))}))


def encoded(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """Piece ids of each whole text: (doc_id, n_pieces, ids, exact, next_best).

    ``docs`` has doc_id and text; other columns are ignored. ``exact`` tells whether
    decoding the ids gives the text back. It is false only for texts that hold the space
    mark of the model themselves, which decodes to a space. Null and empty texts have no ids.
    ``next_best`` has the other ``n_best - 1`` best segmentations, best first: by how much they
    score less, and their changes to ``ids``, each with the first id replaced (from 0), how
    many are, and the ids in their place. There are fewer if the text has no more.
    ``model_file`` is read here and sent to the executors; its size is that of a vocabulary.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        # A model of its own for each task: workers outlive tasks, its segments must not.
        model = PieceModel(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids, others = zip(*model.encode_n_best(texts, n_best))
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                    pa.array([model.decode(i) == t for i, t in zip(ids, texts)]),
                    pa.array([[{"loss": loss, "changes": [dict(zip(("first", "n", "ids"), c)) for c in changes]}
                               for loss, changes in x] for x in others], NEXT_BEST)],
                    ["doc_id", "n_pieces", "ids", "exact", "next_best"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, n_pieces long, ids array<int>, exact boolean, "
        "next_best array<struct<loss: double, changes: array<struct<first: int, n: int, ids: array<int>>>>>")

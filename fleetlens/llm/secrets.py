"""Secrets in texts: fixed patterns, and a conditional random field that finds what looks and stands like them.

Every token of a text is tagged as the begin or the inside of a secret or as outside; quotes, brackets and signs of assignment
are tokens of their own, and a text is one chain.  The field is trained on pieces of a sample of the documents, in which the
patterns' matches are the secrets.  Its features leave out the characters themselves: shape, neighbouring words and signs, and
features of the whole text.

Each feature depends on one token and its place relative to the tagged one, so the scores of a word are computed once for each
place.  Decoding first rules out the tokens that no secret worth its score can hold; the few others are decoded exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import written

KINDS = ("assign", "access", "hex", "model")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = r"AKIA[A-Z0-9]{16,}", r"[0-9a-f]{24,}"
TOKEN = r"""[^\s"'`=:<>(){}\[\],;|]+|["'`=:<>(){}\[\],;|]"""
QUOTES, SIGNS = frozenset("\"'`"), frozenset("\"'`=:<>(){}[],;|")
# Documents that the field is trained on at most, of those with and of those without a match: those with the smallest hashes.
MAX_TRAINING = 3_000
# Pieces of each of them at most, spread over the text: around matches, and around digits and signs.  One more is from anywhere.
MAX_PIECES = 4
# Characters of a piece before and after its middle.
AROUND = 80
# Features learnt at most: the most frequent ones.
FEATURES = 1 << 14
# Features of fewer sampled tokens are not learnt: they would only tell apart secrets that the patterns miss.
LEAST_TOKENS = 5
# Tokens scored at a time, and words whose scores are kept.
BLOCK_TOKENS, MAX_WORDS = 200_000, 300_000
BEGIN, INSIDE, OUTSIDE, UNKNOWN = range(4)

SPAN = "array<struct<kind: int, start: int, end: int>>"
PIECES = "array<struct<text: string, secrets: array<int>>>"


def pattern_spans(text: str, patterns) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the patterns' matches, by start and kind."""
    assign, access, hexes = patterns
    found = []
    low = text.lower()
    if any(word in low for word in ("passw", "secret", "token", "api")):  # else the slow pattern cannot match
        found += [(0, m.start(), m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in access.finditer(text)]
    found += [(2, *m.span()) for m in hexes.finditer(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def _patterns() -> tuple[re.Pattern, re.Pattern, re.Pattern]:
    return re.compile(ASSIGN, re.I | re.A), re.compile(ACCESS), re.compile(HEX)


def _is_plain(token: str) -> bool:
    """Whether a token looks like an ordinary word or number."""
    core = token.strip(".!?*&$%#~_/+-")
    return not core or core.isdigit() or core.isalpha() and not any(c.isupper() for c in core[1:]) or core.isalpha() and core.isupper() and len(core) < 8


@lru_cache(1 << 16)
def _shape(length: int, digits: int, uppers: int, distinct: int, plain: bool, symbols: bool) -> tuple[str, ...]:
    shape = f"{min(9, length // 4)} {digits * 4 // length} {uppers * 4 // length} {min(4, distinct // 4)}"
    return "always", f"plain {plain}", f"symbols {symbols}", f"shape {plain} {shape}"


def _own(token: str) -> tuple[str, ...]:
    """What a token tells of itself."""
    if token in SIGNS or not token:
        return "always", "sign"
    if token.isalpha() and token.islower():
        return _shape(len(token), 0, 0, len(set(token)), True, False)
    digits, uppers = sum(map(str.isdigit, token)), sum(map(str.isupper, token))
    return _shape(len(token), digits, uppers, len(set(token)), _is_plain(token), not token.isalnum())


def _around(token: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """What a token tells of the next word and of the token before it."""
    low = token.lower()
    return (f"before {low}", f"before {low[:4]}~"), (f"after {low}",)


def _near(token: str) -> tuple[tuple[str, ...], ...]:
    """What a token tells of the token after it, of the value after it, of the next word and of the token before it."""
    sign = token if token in ("=", ":", ">") else "-"
    return (f"quoted {token in QUOTES}",), (f"sign {sign}",), *_around(token)


def _places(is_sign: np.ndarray, is_quote: np.ndarray) -> list[np.ndarray]:
    """For each token, the positions of those that its features come from, first itself, then in the order of _near."""
    here = np.arange(len(is_sign))
    before = np.maximum(here - 1, 0)
    value, word = (np.maximum.accumulate(np.where(skipped, 0, here))[before] for skipped in (is_quote, is_sign))
    return [here, before, value, word, np.minimum(here + 1, len(here) - 1)]


def _whole(text: str) -> list[str]:
    lines = text.count("\n") + 1
    return [f"line length {min(9, len(text) // lines // 40)}", f"code {text.count('{') + text.count(';') > lines // 2}"]


def pieces(text: str, spans: list[tuple[int, int, int]], assign: re.Pattern, anywhere: int) -> list[dict]:
    """Parts of a text to learn from, each with the starts and ends of the secrets in it."""
    values = [(assign.match(text, start).start(2) if kind == 0 else start, end) for kind, start, end in spans]
    marks = [m.span() for m in re.finditer(r"""[0-9]+|[=:"'`]""", text)]
    place = anywhere % max(1, len(text))
    chosen = [(place, place)]
    for found in (values, marks):
        step = max(1, -(-len(found) // MAX_PIECES))
        chosen += found[anywhere % step :: step]
    out, done = [], 0
    for start, end in sorted(chosen):
        if start < done or start == len(text):
            continue  # in the piece before
        low, high = max(start - AROUND, done), min(end, start + 4 * AROUND) + AROUND
        while 0 < low < start and not text[low - 1].isspace():
            low += 1
        while high < len(text) and high < end + 4 * AROUND and not text[high].isspace():
            high += 1
        inside = [x - low for s, e in values if s < high and low < e for x in (s, e)]
        out.append({"text": text[low:high], "secrets": inside})
        done = high
    return out


def tagged(piece: str, secrets: list[int], whole: list[str]) -> tuple[list[list[str]], list[int]]:
    """The features and tags of a piece's tokens."""
    found = [("", 0, 0), *((m.group(), *m.span()) for m in re.finditer(TOKEN, piece)), ("", 0, 0)]
    told = [(_own(token), *_near(token)) for token, *_ in found]
    places = _places(np.array([t in SIGNS for t, *_ in found]), np.array([t in QUOTES for t, *_ in found]))
    ranges, names, tags, last = list(zip(secrets[::2], secrets[1::2], strict=True)), [], [], None
    for i, (token, start, end) in enumerate(found[1:-1], 1):
        names.append([name for part, at in enumerate(places) if not part or token not in SIGNS for name in told[at[i]][part]] + whole)
        holder = next((r for r in ranges if r[0] < end and start < r[1]), None)
        tag = OUTSIDE if holder is None else INSIDE if holder == last else BEGIN
        if tag == OUTSIDE and found[places[2][i]][0] in ("=", ":") and token not in SIGNS and not _is_plain(token):
            tag = UNKNOWN  # an assigned value may be a secret that the patterns miss, so nothing is learnt from it
        tags.append(tag)
        last = holder
    return names, tags


def _expected(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the tags (chain, token, tag), and the expected number of each move, of chains of one length."""
    forward, backward = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
    for i in range(1, scores.shape[1]):
        forward.append(scores[:, i] + np.logaddexp.reduce(forward[-1][:, :, None] + moves, axis=1))
        backward.append(np.logaddexp.reduce(moves + (scores[:, -i] + backward[-1])[:, None, :], axis=2))
    ahead, behind = np.stack(forward, 1), np.stack(backward[::-1], 1)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[..., None])
    return np.exp(ahead + behind - total), pairs.sum(axis=(0, 1))


class Field:
    """Linear-chain conditional random field over the three tags; inside must follow begin or inside."""

    def __init__(self) -> None:
        self.weights, self.moves = np.zeros((FEATURES + 1, 3)), np.zeros((3, 3))  # the last feature fills up lists
        self.barred = np.zeros((3, 3))
        self.barred[OUTSIDE, INSIDE] = -1e9

    def emissions(self, chain: list[list[int]]) -> np.ndarray:
        scores = np.stack([self.weights[np.array(f, int)].sum(axis=0) for f in chain])
        scores[0, INSIDE] = -1e9
        return scores

    def fit(self, chains: list[tuple[list[list[int]], list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Field:
        """Maximise the likelihood of the known tags by adaptive gradient steps, some chains of one length at a time."""
        width = max(len(f) for chain, _ in chains for f in chain)
        by_length: dict[int, list] = {}
        for chain, tags in chains:
            by_length.setdefault(len(tags), []).append(([f + [FEATURES] * (width - len(f)) for f in chain], tags))
        batches = []
        for _, same in sorted(by_length.items()):
            for i in range(0, len(same), 64):
                features, tags = (np.array(x) for x in zip(*same[i : i + 64], strict=True))
                batches.append((features, np.where((tags[..., None] == np.arange(3)) | (tags[..., None] == UNKNOWN), 0.0, -1e9)))
        squares, move_squares = np.full_like(self.weights, 1e-6), np.full((3, 3), 1e-6)
        draw = np.random.default_rng(1)
        for _ in range(rounds):
            for at in draw.permutation(len(batches)):
                features, known = batches[at]
                scores, moves = self.weights[features].sum(axis=2), self.moves + self.barred
                scores[:, 0, INSIDE] = -1e9
                (right, right_moves), (now, now_moves) = _expected(scores + known, moves), _expected(scores, moves)
                slope = np.repeat((right - now).reshape(-1, 3), width, axis=0)
                step = np.stack([np.bincount(features.ravel(), slope[:, tag], FEATURES + 1) for tag in range(3)], axis=1) - decay * self.weights
                step[FEATURES] = 0
                squares += step * step
                self.weights += rate * step / np.sqrt(squares)
                step = right_moves - now_moves - decay * self.moves
                move_squares += step * step
                self.moves += rate * step / np.sqrt(move_squares)
        return self

    def best(self, scores: np.ndarray) -> list[int]:
        """The most likely tags (Viterbi)."""
        best, back = scores[0], []
        for s in scores[1:]:
            reach = best[:, None] + self.moves + self.barred
            back.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + s
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def decode(self, chain: list[list[int]]) -> list[int]:
        """The most likely tags of tokens with these features."""
        return self.best(self.emissions(chain))

    def secret_tokens(self, scores: np.ndarray) -> list[tuple[int, int]]:
        """(position, tag) of the tokens that are not outside in the most likely tags.  The first and the last token are outside.

        Setting a run of such tokens to outside changes its score by at most the sum of ``gain`` and one more move.  A token in no
        run for which that is positive is outside, so only the others need decoding, between tokens that are outside.
        """
        moves = self.moves + self.barred
        move = max(0.0, float((moves - moves[OUTSIDE, OUTSIDE]).max()))
        gain = scores[:, :OUTSIDE].max(axis=1) - scores[:, OUTSIDE] + move
        gain[[0, -1]] = -1e6
        sums = np.concatenate([[0.0], np.cumsum(gain)])
        most = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
        maybe = most + move > -1e-6
        maybe[[0, -1]] = False
        edges = np.flatnonzero(np.diff(maybe)) + 1
        out = []
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            part = scores[start:end].copy()
            part[0] += moves[OUTSIDE]
            part[-1] += moves[:, OUTSIDE]
            out += [(int(start) + i, tag) for i, tag in enumerate(self.best(part)) if tag != OUTSIDE]
        return out


class Words(dict):
    """Numbers of words, and for each word the rows of ``scores`` that it gives to itself and to the tokens around it."""

    def __init__(self, field: Field, places: dict[str, int]) -> None:
        self.weights = {name: field.weights[at] for name, at in places.items()}
        self.rows: dict[tuple[str, ...], int] = {}
        self.sums: list[np.ndarray] = []
        self.plain = [self.row(names) for names in _near("")[:2]]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[tuple[int, ...]] = []
        self.about = np.zeros((0, 7), np.int32)

    def sum(self, names: tuple[str, ...] | list[str]) -> np.ndarray:
        return sum((self.weights[name] for name in names if name in self.weights), np.zeros(3))

    def row(self, names: tuple[str, ...]) -> int:
        if (at := self.rows.get(names)) is None:
            at = self.rows[names] = len(self.sums)
            self.sums.append(self.sum(names))
        return at

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        quoted, sign = map(self.row, _near(word)[:2]) if word in SIGNS else self.plain
        before, after = _around(word)
        known = self.weights
        before = self.row(tuple([name for name in before if name in known]))
        after = self.row(after if after[0] in known else ())
        self.fresh.append((self.row(_own(word)), quoted, sign, before, after, word in SIGNS, word in QUOTES))
        return at

    def look_up(self, chain: list[str]) -> np.ndarray:
        """For each word of the chain, its five rows of scores, whether it is a sign and whether it is a quote."""
        if len(self) > MAX_WORDS:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, chain), np.int64, len(chain))
        if self.fresh:
            self.about = np.concatenate([self.about, np.array(self.fresh, np.int32)])
            self.fresh = []
        return self.about[numbers]


def model_spans(texts: list[str], field: Field, words: Words, token: re.Pattern) -> list[list[tuple[int, int]]]:
    """(start, end) of the secrets that the field finds in each text."""
    chain, sizes = [""], []
    for text in texts:
        found = token.findall(text)
        chain += found
        chain.append("")
        sizes.append(len(found) + 1)
    about = words.look_up(chain)
    sums = np.stack(words.sums)
    own, *around = (sums[about[at, part]] for part, at in enumerate(_places(about[:, 5] > 0, about[:, 6] > 0)))
    scores = own + sum(around) * (about[:, 5:6] == 0)  # the neighbours of a sign tell nothing of it
    scores[1:] += np.repeat(np.array([words.sum(_whole(text)) for text in texts]).reshape(-1, 3), sizes, axis=0)
    ends = np.cumsum(sizes)
    scores[np.concatenate([[0], ends])] = -1e6, -1e6, 0.0  # between texts
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    places: dict[int, list[tuple[int, int]]] = {}
    for at, tag in field.secret_tokens(scores):
        row = int(np.searchsorted(ends, at))
        if row not in places:
            places = {row: [m.span() for m in token.finditer(texts[row])]}
        start, end = places[row][at - 1 - int(ends[row] - sizes[row])]
        if tag == INSIDE:
            start = out[row].pop()[0]
        out[row].append((start, end))
    return out


def _examples(docs: DataFrame) -> DataFrame:
    """The documents to learn from, of ``docs`` (order, text): of each partition those with the smallest order."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _patterns()
        kept: dict[bool, list] = {True: [], False: []}
        for batch in batches:
            for order, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                spans = pattern_spans(text, patterns)
                heap = kept[bool(spans)]
                if len(heap) == MAX_TRAINING and order >= -heap[0][0]:
                    continue
                put = heappush if len(heap) < MAX_TRAINING else heapreplace
                put(heap, (-order, _whole(text), [(p["text"], p["secrets"]) for p in pieces(text, spans, patterns[0], order % (1 << 40))]))
        piece = pa.struct([("text", pa.string()), ("secrets", pa.list_(pa.int32()))])
        types = pa.schema([("matched", pa.bool_()), ("order", pa.int64()), ("whole", pa.list_(pa.string())), ("pieces", pa.list_(piece))])
        for matched, heap in kept.items():
            rows = [{"matched": matched, "order": -o, "whole": w, "pieces": [{"text": t, "secrets": s} for t, s in p]} for o, w, p in heap]
            yield pa.RecordBatch.from_pylist(rows, types)

    return docs.mapInArrow(draw, f"matched boolean, order long, whole array<string>, pieces {PIECES}")


def learnt(docs: DataFrame) -> tuple[Field, dict[str, int]] | None:
    """The field and the numbers of its features, from ``docs`` (order, text); None without a match to learn from."""
    drawn = written(_examples(docs), "secret-examples")
    rows = [row for part in ("matched", "NOT matched") for row in drawn.where(part).orderBy("order").limit(MAX_TRAINING).collect()]
    chains = [tagged(piece.text, piece.secrets, row.whole) for row in rows for piece in row.pieces]
    chains = [(names, tags) for names, tags in chains if tags]
    if not {BEGIN, OUTSIDE} <= {tag for _, tags in chains for tag in tags}:
        return None
    uses = Counter(name for names, _ in chains for token in names for name in token)
    places = {name: i for i, (name, n) in enumerate(sorted(uses.items(), key=lambda x: (-x[1], x[0]))[:FEATURES]) if n >= LEAST_TOKENS}
    return Field().fit([([[places[n] for n in token if n in places] for token in names], tags) for names, tags in chains]), places


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, and spans, an array of (kind, start, end) by start and kind.

    Positions count characters, the end is exclusive, and ``kind`` is a position in KINDS.  The field adds spans where no
    pattern matches.  A null text is empty.  Where no document holds a match or nothing else, the field adds nothing.
    """
    model = learnt(docs.select(F.xxhash64(id_col, text_col).alias("order"), F.col(text_col).alias("text")))

    @F.arrow_udf(SPAN)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns, token = _patterns(), re.compile(TOKEN)
        words = Words(*model) if model else None
        spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

        def judged(texts: list[str]) -> list[list[dict]]:
            added = model_spans(texts, model[0], words, token) if model else [[] for _ in texts]
            out = []
            for text, more in zip(texts, added, strict=True):
                base = pattern_spans(text, patterns)
                free = [(3, start, end) for start, end in more if not any(b[1] < end and start < b[2] for b in base)]
                out.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(base + free, key=lambda s: (s[1], s[0]))])
            return out

        for batch in batches:
            rows, texts, size = [], [], 0
            for value in batch:
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size > 5 * BLOCK_TOKENS:
                    rows += judged(texts)
                    texts, size = [], 0
            yield pa.array(rows + (judged(texts) if texts else []), spans)

    return docs.select(F.col(id_col).alias(id_col), scan(F.col(text_col)).alias("spans"))

"""Byte-pair encoding by speculation: propose, check adjacent pairs, merge only where a check fails.

Greedy longest match proposes tokens for a word.  They are what merging would
give exactly when no merge crosses any boundary between two neighbours, which
is tested for all boundaries of a batch at once.  Only words that fail are
merged step by step.  Encoded words are remembered, so a batch costs little
more than looking its words up.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

CACHED_WORDS = 500_000
LONG_WORD = 256  # longer words are merged one by one with a queue
_NEVER = np.int64(1 << 40)
_END = 10  # marks a word's end; a line break never occurs inside a word


class WordBpe:
    """Encoder for a word-end BPE vocabulary file (lower case, NFC, white space dropped)."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max(*vocab.values(), *self.special.values(), 0) + 1)
        for text, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = text
        # Bytes that print stand for themselves in the file, the others follow from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        symbol = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}
        byte = {ord(c): chr(b) for b, c in symbol.items()}
        self.inner = np.array([vocab.get(symbol[b], -1) for b in range(256)])
        self.final = np.array([vocab.get(symbol[b] + end, -1) for b in range(256)])

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = {(vocab[a], vocab[b]): (r, vocab[a + b]) for r, (a, b) in reversed(list(enumerate(merges)))}
        self.pairs = pairs
        table = np.array(sorted((a * len(self.tokens) + b, r, whole) for (a, b), (r, whole) in pairs.items()), np.int64).reshape(-1, 3)
        self.codes, self.ranks, self.wholes = np.concatenate((table, [[1 << 62, _NEVER, 0]])).T.copy()
        self.made = np.full(len(self.tokens), -1, np.int64)  # the merge that makes a token; -1 for single symbols
        self.left, self.right = np.zeros((2, len(self.tokens)), np.int64)
        for (a, b), (r, whole) in pairs.items():
            if self.made[whole] < 0 or r < self.made[whole]:
                self.made[whole], self.left[whole], self.right[whole] = r, a, b
        # Merging reaches a token if it reaches both halves and nothing joins them otherwise before the last merge.
        reachable = self.made < 0
        built = np.flatnonzero(~reachable)
        apart = self.stay_apart(self.left[built], self.right[built], self.made[built])
        for i in np.argsort(self.made[built]):
            t = built[i]
            reachable[t] = apart[i] and reachable[self.left[t]] and reachable[self.right[t]]
        self.longest_match = ahocorasick.Automaton()
        for text, i in vocab.items():
            inner = text.removesuffix(end)
            key = inner.translate(byte) + chr(_END) * (inner != text)
            if reachable[i] and chr(_END) not in key[:-1] and (key[-1:] != chr(_END) or len(key) > 1):
                self.longest_match.add_word(key, i * 4096 + len(key))
        self.longest_match.make_automaton()
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n").findall
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.cache: dict[str, bytes] = {}

    def _look_up(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Row of each pair in the merge table; the last row if it has none."""
        code = a * len(self.tokens) + b
        at = np.searchsorted(self.codes, code)
        at[self.codes[at] != code] = len(self.codes) - 1
        return at

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves the boundary between neighbours a and b alone (up to a merge ``until``).

        Undoes the later of the merges that made the two pieces at the
        boundary, again and again.  A merge across it would have come first
        if its rank is below the rank of the merge that used up either piece.
        """
        ok = np.ones(len(a), bool)
        live = np.arange(len(a))
        next_a = np.full(len(a), _NEVER) if until is None else until
        next_b = next_a - 1
        while len(live):
            rank = self.ranks[self._look_up(a, b)]
            crossed = (rank < next_a) & (rank <= next_b)
            ok[live[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            undo_a = made_a > made_b
            go = ~crossed & ((made_a >= 0) | (made_b >= 0))
            a, b, next_a, next_b = (
                np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go],
                np.where(undo_a, made_a, next_a)[go], np.where(undo_a, next_b, made_b)[go])
            live = live[go]
        return ok

    def merge_long(self, ids: list[int]) -> list[int]:
        """Exact merging of one word: the lowest-ranked pair first, the leftmost of equals."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = []

        def offer(i):
            if i >= 0 and after[i] < len(ids) and (pair := self.pairs.get((ids[i], ids[after[i]]))):
                heapq.heappush(queue, (pair[0], i, ids[i], ids[after[i]], pair[1]))

        for i in range(len(ids)):
            offer(i)
        while queue:
            _, i, a, b, whole = heapq.heappop(queue)
            j = after[i]
            if ids[i] == a and j < len(ids) and ids[j] == b:
                ids[i], ids[j], after[i] = whole, -1, after[j]
                if after[i] < len(ids):
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [t for t in ids if t >= 0]

    def merge(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words side by side: each step joins every word's lowest-ranked leftmost pair."""
        if not len(ids):
            return ids, word
        done = []
        pair = self._look_up(ids, np.append(ids[1:], 0))
        pair[np.append(word[1:] != word[:-1], True)] = len(self.codes) - 1
        while len(ids):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(start, len(ids)))
            key = self.ranks[pair] * (1 << 20) + np.arange(len(ids)) - np.repeat(start, size)
            best = np.minimum.reduceat(key, start)
            over = best >= _NEVER * (1 << 20)
            if over.any():
                stay = ~np.repeat(over, size)
                done.append((ids[~stay], word[~stay]))
                ids, word, pair, best, size = ids[stay], word[stay], pair[stay], best[~over], size[~over]
                start = np.cumsum(size) - size
            at = start + best % (1 << 20)
            ids[at] = self.wholes[pair[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, word, pair = ids[keep], word[keep], pair[keep]
            for i in (at, at[at > 0] - 1):
                j = np.minimum(i + 1, len(ids) - 1)
                pair[i] = np.where((i < j) & (word[i] == word[j]), self._look_up(ids[i], ids[j]), len(self.codes) - 1)
        ids, word = (np.concatenate(x) for x in zip(*done)) if done else (ids, word)
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and the word that each belongs to."""
        raw = ("\n".join(words) + "\n").encode("utf-8", "replace")
        found = self.longest_match.iter_long(raw.decode("latin-1"))
        last, value = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2).T
        ids, size = value // 4096, value % 4096
        symbols = np.frombuffer(raw, np.uint8)
        ends = np.flatnonzero(symbols == _END)
        owner = np.cumsum(symbols == _END) - (symbols == _END)
        word = owner[last]
        length = np.diff(ends, prepend=-1)
        wrong = np.bincount(word, size, len(ends)) != length  # the proposal left something out
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong[word[inner[~self.stay_apart(ids[inner], ids[inner + 1])]]] = True
        failing = np.flatnonzero(wrong)
        if not len(failing):
            return ids, word
        base = np.where(np.append(symbols[1:] == _END, False), self.final[symbols], self.inner[symbols])
        chosen = (symbols != _END) & wrong[owner] & (base >= 0)
        short = chosen & (length <= LONG_WORD)[owner]
        parts = [(ids[~wrong[word]], word[~wrong[word]]), self.merge(base[short], owner[short])]
        for w in failing[length[failing] > LONG_WORD]:
            merged = self.merge_long(base[chosen & (owner == w)].tolist())
            parts.append((np.array(merged, np.int64), np.full(len(merged), w)))
        ids, word = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def _learn(self, pieces: list[str]) -> None:
        words = self.words("\n".join(pieces) + "\n")
        breaks = np.flatnonzero(np.fromiter((w == "\n" for w in words), bool, len(words)))
        ids, word = self.encode_words([w for w in words if w != "\n"])
        to = np.searchsorted(word, breaks - np.arange(len(breaks))) * 4  # the first id after each piece
        data = ids.astype("<u4").tobytes()
        self.cache.update(zip(pieces, (data[i:j] for i, j in zip([0, *to.tolist()], to.tolist()))))

    def _pieces(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma: letters are lowered one by one
        text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
            return regex.split(r"\p{White_Space}+", text)
        return text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; null and empty texts have none."""
        parts = [[self._pieces(p) if i % 2 == 0 else p for i, p in enumerate(self.split_special(t))] if t and "<|" in t else [self._pieces(t or "")] for t in texts]
        pieces = set().union(*(p for text in parts for p in text if isinstance(p, list)))
        new = pieces.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = pieces
        if new:
            self._learn(list(new))
        get = self.cache.__getitem__
        return [b"".join([b"".join(map(get, p)) if isinstance(p, list) else self.special[p].to_bytes(4, "little") for p in text]) for text in parts]

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts joined by spaces; word ends stay marked."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(1)
def load(path: str) -> WordBpe:
    """The encoder of a vocabulary file, made once per worker."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(json.load(file))


def shared_encoder(docs: DataFrame, vocabulary: str):
    """Send the vocabulary file to all executors; the result gives the encoder inside a task."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    return lambda: load(SparkFiles.get(name))


def slices(batch: pa.RecordBatch, max_bytes: int = 1 << 21):
    """Cut a batch with a text column into parts of about ``max_bytes`` of text."""
    from readmit.llm.words import text_slices

    return (batch.slice(row, len(at) - 1) for row, _, at in text_slices(batch["text"], max_bytes))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text: doc_id, ids, decoded.

    Null and empty texts give no ids and an empty string.  Rows are handled
    one by one, so repeated rows give repeated results.
    """
    encoder = shared_encoder(docs, vocabulary)

    def encoded(batches):
        bpe = encoder()
        for batch in batches:
            for part in slices(batch):
                found = bpe.encode(part["text"].to_pylist())
                ids = [np.frombuffer(x, "<u4") for x in found]
                to = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(to, np.concatenate(ids).astype(np.int32)), pa.array([bpe.decode(x.tolist()) for x in ids])],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of every text's ids and decoded text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The same encoding as ``encode_documents``; only digests leave the task.
    """
    encoder = shared_encoder(docs, vocabulary)

    def digested(batches):
        bpe = encoder()
        numbers = [str(i) for i in range(len(bpe.tokens))]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for part in slices(batch):
                ids = [np.frombuffer(x, "<u4").tolist() for x in bpe.encode(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array([digest(" ".join(map(numbers.__getitem__, x))) for x in ids], pa.string()),
                     pa.array([digest(bpe.decode(x)) for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

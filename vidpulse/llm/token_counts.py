"""Exact token counts of whole texts, for every prefix, by dynamic programming over words.

A byte-pair encoder with word ends never merges across white space, so the count of a text is the
sum over its words. Within a word, the encoding of each prefix ends with one token, and taking
that token away leaves the encoding of a shorter prefix. So a table of last tokens gives the exact
count at every prefix without encoding any of them.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import unicodedata
from collections import ChainMap
from collections.abc import Iterator, MutableMapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words whose counts a worker keeps; the table starts anew when full.
KEPT_WORDS = 1_000_000
#: Pieces of more characters get a prefix table of their own.
LONG_PIECE = 100


class PrefixCounter(dict):
    """Token counts of words under one tokenizer file (byte-pair encoding with word ends).

    Maps a word in UTF-8 to its number of tokens; counts are worked out on first use.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        tokenizer, described = Tokenizer.from_str(definition), json.loads(definition)
        model = described["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end:
            raise ValueError("prefix counts need a byte-pair encoder that marks word ends")
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.vocabulary = frozenset(model["vocab"])
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocabulary)
        special = [re.escape(t["content"]) for t in described["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.prefixes: dict[str, tuple[str, int]] = {}

    def total(self, text: str) -> int:
        """Tokens of a whole text."""
        words = text.encode().split()
        self.learn({word for word in words if word not in self})
        return sum(map(self.__getitem__, words))

    def learn(self, words: set[bytes]) -> None:
        """Work out the counts of some new words, cutting them all into pieces at once."""
        if len(self) + len(words) > KEPT_WORDS:
            self.clear()
            self.prefixes.clear()
        plain = [w for w in words if not (self.special and self.special.search(w.decode()))]
        joined = self.normalize(" ".join(w.decode() for w in plain))
        if joined.count(" ") == len(plain) - 1:
            ends = list(itertools.accumulate(len(w) + 1 for w in joined.split(" ")))
            counts, at = [0] * len(plain), 0
            for piece, (start, _) in self.cut(joined):
                while start >= ends[at]:
                    at += 1
                counts[at] += self.piece(piece)
            self.update(zip(plain, counts, strict=True))
        self.update((w, self.count(w.decode())) for w in words if w not in self)

    def __missing__(self, word: bytes) -> int:
        self[word] = count = self.count(word.decode())
        return count

    def count(self, text: str) -> int:
        """Tokens of a text without white space. A special token in it counts once."""
        parts = self.special.split(text) if self.special else [text]
        pieces = (p for part in parts[::2] if part for p, _ in self.cut(self.normalize(part)))
        return len(parts) // 2 + sum(self.piece(p) for p in pieces)

    def piece(self, piece: str) -> int:
        """Tokens of one piece, whose last token carries the word end."""
        # Filling the table from the front keeps look-ups in long pieces from nesting deeply.
        table = {} if len(piece) > LONG_PIECE else self.prefixes
        for end in range(1, len(piece)) if table is not self.prefixes else ():
            self.prefix(piece, end, table)
        return self.closing(piece, len(piece), self.end, table)[1]

    def prefix(self, piece: str, end: int, table: dict) -> tuple[str, int]:
        """Last token and number of tokens of ``piece[:end]`` while the word goes on."""
        key = end if table is not self.prefixes else piece[:end]
        found = table.get(key)
        if found is None:
            found = table[key] = self.closing(piece, end, "", table)
        return found

    def closing(self, piece: str, end: int, mark: str, table: dict) -> tuple[str, int]:
        """The one token that ends ``piece[:end]`` and agrees with the encoding before it."""
        for start in range(max(0, end - self.longest), end):
            token = piece[start:end] + mark
            if token in self.vocabulary:
                last, count = self.prefix(piece, start, table) if start else ("", 0)
                if self.fits(last, token):
                    return token, count + 1
        raise ValueError(f"no token ends {piece[:end]!r}")

    def fits(self, left: str, right: str) -> bool:
        """Whether the encoder leaves these two tokens as they are when they meet."""
        pair = (left, right)
        found = self.neighbours.get(pair)
        if found is None:
            if len(self.neighbours) >= KEPT_WORDS:
                self.neighbours.clear()
            found = self.neighbours[pair] = self.merged(left, right) == [t for t in pair if t]
        return found

    def merged(self, left: str, right: str) -> list[str]:
        """The encoding of two joined tokens, by applying the merges in order."""
        body = right.removesuffix(self.end)
        parts = [*left, *body]
        if body != right:
            parts[-1] += self.end
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(itertools.pairwise(parts)))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def longest_prefix(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of ``text`` that has at most ``limit`` tokens."""
        spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        totals = np.cumsum([self[text[a:b].encode()] for a, b in spans])
        over = int(np.searchsorted(totals, limit, side="right"))
        if over == len(spans):
            return len(text)
        start, end = spans[over]
        return start + self.longest_start(text[start:end], limit - (int(totals[over - 1]) if over else 0))

    def longest_start(self, word: str, limit: int) -> int:
        """Characters of the longest start of a word that has at most ``limit`` tokens."""
        best = start = settled = 0
        specials = [m.span() for m in self.special.finditer(word)] if self.special else []
        # A special token only counts once it is complete; until then, its characters are plain text.
        for begin, end in [*specials, (len(word), len(word) + 1)]:
            for length, tokens in self.starts(word[start : end - 1], limit - settled):
                if settled + tokens <= limit:
                    best = start + length
            if begin == len(word):
                break
            settled += self.count(word[start:begin]) + 1
            start = end
            if settled > limit:
                break
        return best

    def starts(self, text: str, most: int) -> Iterator[tuple[int, int]]:
        """Length and number of tokens of every start of ``text``, until all others have over ``most``.

        The text is cut where characters stop acting on each other, so each start is a start of the
        normalized text, but for a few characters at its end.
        """
        yield 0, 0
        cuts = [k for k, c in enumerate(text) if k == 0 or not acts_on_previous(text[k - 1], c)]
        clusters = [(a, b, self.normalize(text[a:b])) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        normal = "".join(cluster for _, _, cluster in clusters)
        if normal != self.normalize(text):
            yield from ((k, self.count(text[:k])) for k in range(1, len(text) + 1))
            return
        pieces, at, before, done, held, table = self.cut(normal), 0, 0, 0, 0, {}
        for a, b, cluster in clusters:
            # The last piece that begins before this cluster may go on in it.
            while at + 1 < len(pieces) and pieces[at + 1][1][0] < done:
                before, at, table = before + self.piece(pieces[at][0]), at + 1, {}
                held = len(normal[pieces[at][1][0] : done].encode())
            piece, (start, end) = pieces[at] if pieces else ("", (0, 0))
            if before + held // self.longest > most:
                return
            for k in range(a + 1, b + 1):
                tail = cluster if k == b else self.normalize(text[a:k])
                known = table if k == b and len(tail) == 1 else ChainMap({}, table)
                if len(piece) <= LONG_PIECE or done <= start:
                    tokens = sum(self.piece(p) for p, _ in self.cut(normal[start:done] + tail)) if len(piece) <= LONG_PIECE or done < start else self.joined("", "", tail, known)
                elif done >= end:
                    tokens = self.piece(piece) + sum(self.piece(p) for p, _ in self.cut(normal[end:done] + tail))
                else:
                    tokens = self.joined(piece[:held], normal[done - 1], tail, known)
                yield k, before + tokens
            held += len(cluster.encode()) if done >= start else 0
            done += len(cluster)

    def joined(self, piece: str, last: str, tail: str, table: MutableMapping) -> int:
        """Tokens of a piece and what follows it. ``table`` holds the prefixes of the piece, ``last`` is its end."""
        (more, _), *others = self.cut(last + tail)
        longer = piece + more[len(last.encode()) :]
        return self.closing(longer, len(longer), self.end, table)[1] + sum(self.piece(p) for p, _ in others)


def acts_on_previous(previous: str, char: str) -> bool:
    """Whether two characters may be normalized together: accents, parts of Korean syllables and spaces."""
    return unicodedata.combining(char) > 0 or "\u1160" <= char <= "\u11ff" or previous.isspace() and char.isspace()


@functools.lru_cache(maxsize=2)
def prefix_counter(definition: str) -> PrefixCounter:
    """The worker's counter for a tokenizer definition, kept between tasks."""
    return PrefixCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text of ``docs(doc_id, text)``, and where to cut it.

    ``tokenizer`` is the path of a tokenizer file on the driver. Returns ``doc_id, n_bytes,
    n_tokens, over_limit`` (more than ``limit`` tokens) and ``fits_chars``, the length of the
    longest prefix with at most ``limit`` tokens. Null texts count as empty; repeated rows stay.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(definition)
        for batch in batches:
            n_bytes, n_tokens, fits = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                data = text.encode()
                tokens = counter.total(text)
                n_bytes.append(len(data))
                n_tokens.append(tokens)
                fits.append(len(text) if tokens <= limit else counter.longest_prefix(text, limit))
            over = [n > limit for n in n_tokens]
            columns = [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(over, pa.bool_()), pa.array(fits, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit", "fits_chars"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, fits_chars long"
    return docs.select("doc_id", "text").mapInArrow(count, schema)

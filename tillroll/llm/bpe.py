"""BPE encoding and decoding as a streaming transducer with bounded lookahead.

Whether two neighbouring tokens stay apart depends only on the text before them
and on a fixed number of symbols after them.  That number follows from the
merge list.  So a text is read through a small window, and a token leaves it as
soon as that many symbols lie behind it: memory stays constant however long a
word is.  Decoding feeds the tokens' bytes to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.llm.texts import pieces, text_function
from tillroll.session import read_table

VOCABULARY = "word_bpe_49k.json"
# Words whose tokens a process remembers before it starts afresh.
MEMO_WORDS = 200_000
IDS_AT_ONCE = 1 << 16


def byte_symbols() -> str:
    """One printable character for every byte: itself where it has a glyph, else the next free one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(free)) for b in range(256))


class Memo(dict):
    """Remembers a function's results; forgets all of them when full."""

    def __init__(self, function, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str = "") -> int:
    """Symbols after a boundary that settle whether any merge will ever cross it.

    A merge (a, b) across the boundary needs b whole.  Only an earlier merge
    whose left part ends b can spoil that, and it in turn needs its own right
    part.  The longest such chain is the answer; one pass over the list finds it,
    because merges apply in the order of the list.
    """
    reach: dict[str, int] = {}
    longest = 1
    for a, b in merges:
        last = bool(suffix) and b.endswith(suffix) and len(b) > len(suffix)
        size = len(b) - len(suffix) if last else len(b)
        far = size + (0 if last else max((reach.get(b[k:], 0) for k in range(len(b))), default=0))
        reach[a] = max(reach.get(a, 0), far)
        longest = max(longest, far)
    return longest


class Encoder:
    """Encodes texts with a BPE vocabulary that marks word ends and drops white space."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: k for k, pair in enumerate(pairs)}
        self.never = len(pairs)
        self.lookahead = sufficient_lookahead(pairs, self.suffix)
        self.window = 2 * self.lookahead + max(map(len, self.ids)) + 64
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids.update(special)
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.marker = os.path.commonprefix([*special])
        self.is_special = special.__contains__
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.by_word = Memo(self._word, MEMO_WORDS)
        self.by_chunk = Memo(self._chunk, MEMO_WORDS)
        tokens = {i: t for t, i in self.ids.items()}
        #: What each id adds to the decoded text: a space and the token's own symbols.
        self.shown = [(" " + tokens.get(i, "")).encode() for i in range(max(tokens) + 1)]

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merge list to a few symbols: always the earliest merge, the leftmost first."""
        rank, never = self.rank.get, self.never
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < never:
            k = ranks.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((symbols[k - 1], symbols[k]), never)
            if k < len(ranks):
                ranks[k] = rank((symbols[k], symbols[k + 1]), never)
        return symbols

    def stream(self, word: bytes) -> Iterator[str]:
        """Tokens of one word, each given out once nothing that follows can change it."""
        at = 0
        while at < len(word):
            end = min(len(word), at + self.window)
            symbols = [self.symbols[b] for b in word[at:end]]
            stable = end - self.lookahead
            if end == len(word):
                symbols[-1] += self.suffix
                stable = end + len(self.suffix)
            for token in self.merge(symbols):
                if at + len(token) > stable:
                    break
                yield token
                at += len(token)

    def _word(self, word: str) -> bytes:
        return b"".join([self.packed[t] for t in self.stream(word.encode())])

    def _chunk(self, chunk: bytes) -> bytes:
        """Ids of a run of text without ASCII white space."""
        out = []
        text = chunk.decode()
        for part in self.special.split(text) if self.marker in text else [text]:
            if self.is_special(part):
                out.append(self.packed[part])
                continue
            # Lower case letter by letter: a capital sigma has one small form everywhere.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out.extend(self.by_word[m] if len(m) < 64 else self._word(m) for m in self.words.findall(part))
        return b"".join(out)

    def encode(self, text: str | None) -> Iterator[bytes]:
        """Ids as little-endian unsigned 32-bit integers, part by part."""
        for piece in pieces((text or "").encode()):
            yield b"".join([self.by_chunk[c] if len(c) < 64 else self._chunk(c) for c in piece.split()])

    def decode(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text of a stream of ids: their symbols with a space between tokens."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        first = 1
        for part in parts:
            ids = np.frombuffer(part, dtype="<u4")
            for k in range(0, len(ids), IDS_AT_ONCE):
                data = b"".join(map(self.shown.__getitem__, ids[k : k + IDS_AT_ONCE].tolist()))
                yield machine.decode(data[first:])
                first = 0
        yield machine.decode(b"", True)


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """One encoder per process and vocabulary file."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file's content; by default the 49k word vocabulary in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encoded(text: Column | str, vocabulary: bytes) -> Column:
    """Struct of a text's token ids and their number (NULL counts as empty)."""

    def build():
        encode = encoder(vocabulary).encode

        def row(value: str | None) -> tuple:
            ids = np.frombuffer(b"".join(encode(value)), dtype="<u4").astype(np.int32)
            return len(ids), ids

        return row

    return text_function(build, "n_tokens long, ids array<int>")(text)


def token_digests(text: Column | str, vocabulary: bytes) -> Column:
    """Struct of a text's token count and SHA-256 digests of its ids and of the text they decode to."""

    def build():
        coder = encoder(vocabulary)

        def row(value: str | None) -> tuple:
            ids, back = hashlib.sha256(), hashlib.sha256()
            size = 0

            def seen() -> Iterator[bytes]:
                nonlocal size
                for part in coder.encode(value):
                    ids.update(part)
                    size += len(part) // 4
                    yield part

            for part in coder.decode(seen()):
                back.update(part.encode())
            return size, ids.hexdigest(), back.hexdigest()

        return row

    return text_function(build, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text, one row per document."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", token_digests("text", read_vocabulary()).alias("t")).select("doc_id", "t.*")

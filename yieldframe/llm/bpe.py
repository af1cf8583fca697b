"""Byte-level BPE as a streaming transducer, and the way back from ids to text.

A text is read once from left to right. Two things bound how far ahead one has
to look before a token is final: the pattern that splits a text into pieces
needs ``PATTERN_LOOKAHEAD`` characters, and within a piece the merge list itself
has a sufficient lookahead, which :func:`merge_lookahead` computes. So tokens
leave as soon as they are stable, and memory doesn't grow with the text or with
the longest piece. Most pieces are words that come again and again, so the tokens
of short pieces are kept in a cache of bounded size.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import arrow_type, map_rows

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
"""The split pattern of byte-level BPE vocabularies of this family."""

PATTERN_LOOKAHEAD = 3
"""Characters after a piece that can still change where it ends."""

SEGMENT = 1 << 16
"""Characters that are split into pieces at once."""

CACHED_PIECES = 1 << 19
"""Pieces whose tokens are kept; when there are more, the cache starts anew."""

CACHED_LENGTH = 32
"""Characters of the longest piece that is kept."""

NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def merge_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes after a position that can still change the tokens before it.

    When the text changes from some point on, a merge carries the change to the
    left by its first half. A later merge carries it on only if its second half
    begins with that first half. The longest chain of such merges, in order of
    priority, bounds how far any change can reach; one more token makes sure that
    the token across the border has ended.
    """
    reach: dict[bytes, int] = {}
    longest = token = 0
    for left, right in merges:
        far = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(far, reach.get(left, 0))
        longest, token = max(longest, far), max(token, len(left) + len(right))
    return longest + token


class _Spellings(dict):
    """The bytes of each id; an unknown id has none."""

    def __missing__(self, token: int) -> bytes:
        return b""


class Vocabulary:
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizer file."""

    def __init__(self, text: str) -> None:
        rules = json.loads(text)
        model, letters = rules["model"], byte_letters()
        spelled = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = model["vocab"]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged_id = [ids[a + b] for a, b in merges]
        self.bytes_of = _Spellings({i: spelled(t) for t, i in ids.items() if all(c in letters for c in t)})
        self.id_of_byte = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.lookahead = merge_lookahead((spelled(a), spelled(b)) for a, b in merges)
        if self.added:
            longest_first = sorted(self.added, key=len, reverse=True)
            self.added_pattern = regex.compile("|".join(map(regex.escape, longest_first)))

    def merged(self, piece: bytes) -> list[int]:
        """The tokens of a piece: the pair of the highest priority merges first, from the left."""
        tokens = [self.id_of_byte[b] for b in piece]
        rank = self.ranks.get
        waiting = [rank(a << 32 | b, NO_MERGE) for a, b in pairwise(tokens)]
        while waiting and (best := min(waiting)) != NO_MERGE:
            at = waiting.index(best)
            tokens[at] = made = self.merged_id[best]
            del waiting[at], tokens[at + 1]
            if at:
                waiting[at - 1] = rank(tokens[at - 1] << 32 | made, NO_MERGE)
            if at < len(waiting):
                waiting[at] = rank(made << 32 | tokens[at + 1], NO_MERGE)
        return tokens


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class _Pieces(dict):
    """The packed ids of pieces, made when they are first asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Turns texts into ids, packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pieces = _Pieces(lambda piece: b"".join(self._stable(iter([piece.encode()]))))

    def _whole(self, text: str) -> bytes:
        """Ids of a text that ends where a piece ends."""
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def _stable(self, chunks: Iterator[bytes]) -> Iterator[bytes]:
        """Tokens of one piece that comes in chunks, each as soon as nothing can change it."""
        ahead, bytes_of = self.vocabulary.lookahead, self.vocabulary.bytes_of
        held = b""
        for chunk in chunks:
            held += chunk
            start = 0
            while len(held) - start >= 2 * ahead:
                window = held[start : start + 2 * ahead]
                done, end = [], 0
                for token in self.vocabulary.merged(window):
                    if end + len(bytes_of[token]) > ahead:
                        break
                    done.append(token)
                    end += len(bytes_of[token])
                yield _packed(done)
                start += end
            held = held[start:]
        yield _packed(self.vocabulary.merged(held))

    def _plain(self, text: str) -> Iterator[bytes]:
        """Ids of a text without added tokens, segment by segment."""
        start = 0
        while len(text) - start > SEGMENT:
            if end := _last_border(text, start):
                yield self._whole(text[start:end])
            else:
                end = PIECES.match(text, start).end()
                cuts = range(start, end, SEGMENT)
                yield from self._stable(text[at : min(at + SEGMENT, end)].encode() for at in cuts)
            start = end
        yield self._whole(text[start:])

    def encode(self, text: str | None) -> Iterator[bytes]:
        """Packed ids of a text, part by part. Added tokens are found first, as whole strings."""
        start = 0
        if text and self.vocabulary.added:
            for found in self.vocabulary.added_pattern.finditer(text):
                yield from self._plain(text[start : found.start()])
                yield _packed([self.vocabulary.added[found[0]]])
                start = found.end()
        if text:
            yield from self._plain(text[start:] if start else text)


def _last_border(text: str, start: int) -> int | None:
    """The last place in a segment where a piece ends, whatever follows, and no white space stands before it."""
    space = text.rfind(" ", start + 1, start + SEGMENT)
    if space > 0 and not text[space - 1].isspace() and not text[space + 1].isspace():
        return space
    ends = (m.end() for m in PIECES.finditer(text, start, start + SEGMENT) if not m[0][-1].isspace())
    return max((end for end in ends if end <= start + SEGMENT - PATTERN_LOOKAHEAD), default=None)


def decode(vocabulary: Vocabulary, parts: Iterable[bytes]) -> Iterator[str]:
    """The text of packed ids, part by part.

    A character whose bytes lie in two tokens or parts waits until it is whole;
    bytes that form no character become U+FFFD. Unknown ids are skipped.
    """
    state = codecs.getincrementaldecoder("utf-8")(errors="replace")
    bytes_of = vocabulary.bytes_of
    for part in parts:
        yield state.decode(b"".join(map(bytes_of.__getitem__, array("I", part))))
    yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One per Python worker, kept from task to task."""
    return Encoder(Vocabulary(tokenizer))


def transcode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id``, its token ``ids`` and the text ``decoded`` from them.

    ``tokenizer`` is the text of a byte-level BPE tokenizer file in JSON. ``ids``
    is binary, four little-endian bytes per token; :func:`as_array` unpacks it. A
    null text counts as empty. Rows stay as they are, repeated or without an id;
    other columns are ignored.
    """
    schema = pa.schema([("id", arrow_type(docs, id_col)), ("ids", pa.binary()), ("decoded", pa.string())])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def rows(keys, texts):
        encoder = _encoder(shared.value)
        for key, text in zip(keys, texts):
            parts = list(encoder.encode(text))
            yield key, b"".join(parts), "".join(decode(encoder.vocabulary, parts))

    return map_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), rows, schema)


def n_tokens(ids: str | Column) -> Column:
    """How many tokens a packed column holds."""
    return (F.octet_length(ids) / 4).cast("long")


def as_array(ids: str | Column) -> Column:
    """Packed ids as an array of numbers."""
    column = F.col(ids) if isinstance(ids, str) else ids
    at = F.when(n_tokens(column) > 0, F.sequence(F.lit(0).cast("long"), n_tokens(column) - 1)).otherwise(F.array())
    byte = lambda i, n: F.conv(F.hex(F.substring(column, (i * 4 + n + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.transform(at, lambda i: byte(i, 0) + 256 * byte(i, 1) + 65536 * byte(i, 2) + 16777216 * byte(i, 3))

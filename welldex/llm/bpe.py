"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

Merging in order of priority gives one sequence of tokens for a word, and the tokens up to
any place in it are those of the part before that place.  So a state only needs to know the
last token at each place that a longer token may still start from.  A word takes one step of
the transition table per character and then reads its tokens off the states it went through.

Which tokens may follow each other is built up merge by merge.  Each merge ``(u, v)`` adds one
gadget: ``v`` no longer follows ``u``, and the new token ``uv`` may stand where ``u`` could and
be followed by what could follow ``v``.  Later merges do not change what a gadget copied.  States
and steps are added to the table when a word first needs them, because the whole table is far
larger than the part that texts use.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from ..shipping import kept_in_worker, ship_by_value

BASE = -1
#: Rows encoded at a time.
ROWS = 500
LETTERS = [c for c in map(chr, range(ord("A"), 0x100)) if c.isalpha() and c not in "ªµº"]
PLAIN = re.compile("([%s]+)([.,;:!?]*)" % "".join(LETTERS)).fullmatch
NOTHING = re.compile("(?!)").fullmatch


class State(dict):
    """A row of the transition table: the next state for each character.

    ``text`` is the end of what was read that a token may still begin with, and ``tokens`` the
    last token at its start and after each of its characters.
    """

    __slots__ = ("automaton", "text", "tokens", "token", "size")

    def __init__(self, automaton: MergeAutomaton, text: str, tokens: tuple, size: int):
        self.automaton, self.text, self.tokens = automaton, text, tokens
        self.token, self.size = tokens[-1], size

    def __missing__(self, symbol: str) -> State:
        after = self[symbol] = self.automaton.step(self, symbol)
        return after


class MergeAutomaton:
    """Encodes words, strings of the vocabulary's characters, and emits labels of token ids."""

    #: States kept; the table is then built anew.
    STATES = 300_000

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.ids, self.word_end = vocab, word_end
        self.prefixes = {token[:k] for token in vocab for k in range(1, len(token) + 1)}
        self.merged: dict[int, tuple[int, int, int]] = {}
        self.rule: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            u, v = vocab[left], vocab[right]
            self.rule.setdefault((u, v), rank)
            self.merged.setdefault(vocab[left + right], (rank, u, v))
        self.restart()

    def follows(self, x: int, y: int) -> bool:
        """Whether token ``y`` may stand after token ``x``."""
        known = self.arcs.get((x, y))
        if known is None:
            known = self.arcs[x, y] = self._compile(x, y)
        return known

    def _compile(self, x: int, y: int) -> bool:
        """Undo gadgets, the latest first, until the pair's own merge or two base tokens are left."""
        before = len(self.rule)
        while True:
            if self.rule.get((x, y), before) < before:
                return False
            (born_x, _, x_end), (born_y, y_start, _) = (self.merged.get(t, (BASE, t, t)) for t in (x, y))
            if born_x == born_y == BASE:
                return True
            before = max(born_x, born_y)
            if born_x < born_y and x == y_start == self.merged[y][2]:
                return False  # of three equal tokens, the first two merge
            if born_x >= born_y:
                x = x_end
            if born_y == before:
                y = y_start

    def restart(self) -> None:
        self.arcs: dict[tuple[int, int], bool] = {}
        self.states: dict[tuple | int, State] = {}
        self.start = State(self, "", (None,), 0)

    def step(self, state: State, symbol: str) -> State:
        """The state after ``symbol``, a character or the last one with the mark of a word's end."""
        text = state.text + symbol
        width = len(text) - len(symbol)
        for start in range(width + 1):
            token, before = self.ids.get(text[start:]), state.tokens[start]
            if token is not None and (before is None or self.follows(before, token)):
                break
        else:
            raise ValueError(f"the vocabulary has no token for {symbol!r}")
        if len(symbol) > 1:  # the word ends here
            return self.states.setdefault(token, State(self, "", (token,), width + 1 - start))
        tokens = (*state.tokens, token)
        keep = next((k for k in range(width + 1) if text[k:] in self.prefixes), width + 1)
        text, tokens, size = text[keep:], tokens[keep:], width + 1 - start
        return self.states.setdefault((text, tokens, size), State(self, text, tokens, size))

    def encode(self, word: str) -> list[int]:
        """The tokens of ``word``, read back from the states that it leads through."""
        if not word:
            return []
        if len(self.states) > self.STATES:
            self.restart()
        state, path = self.start, []
        for symbol in word[:-1]:
            state = state[symbol]
            path.append(state)
        state = state[word[-1] + self.word_end]
        tokens, at = [state.token], len(word) - state.size
        while at:
            state = path[at - 1]
            tokens.append(state.token)
            at -= state.size
        return tokens[::-1]


class WordCodec:
    """Encodes and decodes whole texts as the tokenizer file at ``path`` describes.

    The file's own normalizer and splitter cut a text into words; the merges are
    applied by the automaton.
    """

    #: Encoded chunks kept; the memory is then reused.
    REMEMBERED = 150_000

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.label = {i: t for t, i in (*model["vocab"].items(), *self.special.items())}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str
        self.words = tokenizer.pre_tokenizer.pre_tokenize_str
        # How the file spells each letter, for chunks of letters and closing marks, which it may cut in just two.
        self.spelt = {ord(c): "".join(self._cut(c)) for c in LETTERS}
        self.simple = PLAIN if self._cut("Ab.,") == ["ab", ".,"] else NOTHING
        self.chunks: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        return [word for word, _ in self.words(self.normalize(text))]

    def _word(self, word: str) -> bytes:
        return array("I", self.automaton.encode(word)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        plain = self.simple(chunk)
        if plain:
            word, marks = plain.groups()
            word = word.lower() if word.isascii() else word.translate(self.spelt)
            return self._word(word) + self._word(marks) if marks else self._word(word)
        out = []
        for part in self.split.split(chunk) if self.special else [chunk]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                out.extend(map(self._word, self._cut(part)))
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers.

        No word holds white space, so a text is encoded chunk by chunk.
        """
        out = []
        for chunk in text.replace("\n", " ").split(" "):
            ids = self.chunks.get(chunk)
            if ids is None:
                if len(self.chunks) >= self.REMEMBERED:
                    self.chunks.clear()
                ids = self.chunks[chunk] = self._chunk(chunk)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs taken, joined by a space."""
        return " ".join(map(self.label.__getitem__, array("I", ids)))


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", decode: bool = True) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) and, if asked, ``decoded`` to ``docs``.

    A null text is encoded as an empty one, to no ids.  Columns of ``docs`` with
    these names are replaced.  ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_in_worker("codec", definition.value, lambda: WordCodec(definition.value))
        # A few rows at a time, as a batch can hold long texts, and ids and decoded texts come on top.
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            ids = [codec.encode(t or "") for t in batch[text].to_pylist()]
            new = {"token_ids": pa.array(ids, pa.binary())}
            if decode:
                new["decoded"] = pa.array([codec.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, *new.values()], [*batch.schema.names, *new])

    rest = docs.drop("token_ids", "decoded")
    added = [StructField("token_ids", BinaryType()), *[StructField("decoded", StringType())] * decode]
    return rest.mapInArrow(encoded, StructType([*rest.schema, *added]))


ship_by_value(__name__)

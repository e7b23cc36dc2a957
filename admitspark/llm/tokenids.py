"""Token ids of texts by a vocabulary of the tokenizers library, as little-endian numbers.

Many vocabularies drop spaces and letter case and never join text across a
space.  With these, texts are cut into runs of characters between spaces, many
texts at once, and each distinct run is encoded once.  Other vocabularies encode
whole texts.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa

from admitspark.llm.textbytes import row_ranges, text_buffer
from admitspark.tasks import ship_with_tasks

BYTES_AT_ONCE = 8 * 1024 ** 2      # of texts that are cut into runs together
ENCODED_AT_ONCE = 4096
SPACE, LETTER, MARK, ACCENTED = 1, 2, 4, 8      # kinds of bytes; ACCENTED ends a Latin letter that begins with LATIN
LATIN = 0xC3


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """(what each byte counts as, its kind): A-Z count as a-z, and white space as a space."""
    fold, kind = np.arange(256, dtype=np.uint8), np.zeros(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[9:14] = 32
    kind[32] = SPACE
    kind[97:123] = LETTER
    kind[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = MARK
    kind[[b for b in range(0x80, 0xC0) if bytes([LATIN, b]).decode().isalpha()]] = ACCENTED
    return fold, kind


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies, as published with GPT-2."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


FOLD, KIND = _byte_tables()
BYTE_CHARACTERS = _byte_characters()
# Texts whose ids show whether a vocabulary can be used run by run.
PROBES = ("a b", " a", "a ", "a  b", "it's 1 2", "x . , y", "- - é", "a \n b\tc", "... ( c )", "The DOG's 12 dogs'", "Word, word. Word... wo.rd,s",
          "why?! a;b: c;", "É, é. ação; straße!", "the quick brown fox jumps over a lazy dog", "U.S. 1,000.5 x1, don't!", "zzqxj, vkwpb",
          "end*** é&&& ß$% a_b x@y.z {a} <b> [c] a-b `d` e~f ÀÖ. ÷. ×, g/h")


def _is_word(run: str) -> bool:
    """Whether a run is only letters, in the case and form that normalising gives."""
    return run.isalpha() and run == run.lower() and unicodedata.is_normalized("NFC", run)


def _is_byte_level(vocabulary: str) -> bool:
    """Whether the model of a tokenizer reads a character for each byte."""
    before = json.loads(vocabulary).get("pre_tokenizer") or {}
    return any(step.get("type") == "ByteLevel" for step in before.get("pretokenizers", [before]))


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The runs of folded texts, those of spaces too, and the place of each text's first run.

    Marks that follow a Latin letter begin a run of their own, so words are
    found again whatever stands behind them.
    """
    kind = KIND[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = (kind[:-1] == SPACE) != (kind[1:] == SPACE)
    begins[1:-1] |= (kind[1:] == MARK) & (kind[:-1] == LETTER)
    begins[2:-1] |= (kind[2:] == MARK) & (kind[1:-1] == ACCENTED) & (data[:-2] == LATIN)
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    runs = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return runs, np.searchsorted(bounds, offsets)


class TokenEncoder:
    """Encodes texts to bytes, ``width`` of them for each id.

    ``vocabulary`` is the content of a tokenizer file.  ``end`` is an id put
    after each text.  A null text is an empty one.
    """

    def __init__(self, vocabulary: str, end: int | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")       # Spark gives a task one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.byte_level = _is_byte_level(vocabulary)
        self.named = [FOLD[list(t.content.encode())].tobytes() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = id_width(self.tokenizer.get_vocab_size(), end)
        self.end = b"" if end is None else end.to_bytes(self.width, "little")
        data, offsets = text_buffer(pa.array(PROBES))
        self.by_runs = list(self._by_runs(FOLD[data], offsets)) == [self._pack(ids) for ids in self._whole(PROBES)]

    def _whole(self, texts: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(texts), ENCODED_AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(texts[at:at + ENCODED_AT_ONCE], add_special_tokens=False):
                yield found.ids

    def _pack(self, ids: list[int] | array) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _encode_runs(self, runs: list[bytes]) -> pa.Array:
        """The ids of each run, as bytes.

        Normalised words go to the model at once, since no step before it would
        change or split them.
        """
        words = [run.decode() if run.isalpha() else self._as_word(run.decode()) for run in runs]
        others = self._whole([run.decode() for run, word in zip(runs, words) if word is None])
        tokenize = self.model.tokenize
        ids, ends = array("H" if self.width == 2 else "I"), array("q", [0])
        for word in words:
            ids.extend(next(others) if word is None else [token.id for token in tokenize(word)])
            ends.append(len(ids) * self.width)
        return pa.Array.from_buffers(pa.large_binary(), len(runs), [None, pa.py_buffer(ends), pa.py_buffer(self._pack(ids))])

    def _as_word(self, run: str) -> str | None:
        """A run as the model reads it, or None if it is no normalised word."""
        if not _is_word(run):
            return None
        return run.encode().decode("latin-1").translate(BYTE_CHARACTERS) if self.byte_level else run

    def _by_runs(self, folded: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """The ids of each text in a buffer, without the end id."""
        runs, places = _runs(folded, offsets)
        coded = runs.dictionary_encode()
        content, bounds = text_buffer(self._encode_runs(coded.dictionary.to_pylist()).take(coded.indices))
        ends = bounds[places].tolist()
        for start, end in zip(ends, ends[1:]):
            yield content[start:end].tobytes()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text, and the end id."""
        data, offsets = text_buffer(texts)
        for first, last in row_ranges(offsets, BYTES_AT_ONCE):
            part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            folded = FOLD[part]
            found = self._by_runs(folded, bounds) if self.by_runs else repeat(None, last - first)
            check = self._names_token(folded)
            for ids, start, end in zip(found, bounds, bounds[1:]):
                if ids is None or check and self._names_token(folded[start:end]):
                    ids = self._pack(*self._whole([part[start:end].tobytes().decode()]))
                yield ids + self.end

    def _names_token(self, folded: np.ndarray) -> bool:
        """Whether folded text may hold a token that is known by its exact case."""
        content = folded.tobytes()
        return any(name in content for name in self.named)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, and the end id."""
        return next(self.encode_all(pa.array([text], pa.string())))


def id_width(vocabulary_size: int, end: int | None = None) -> int:
    """Bytes that each id takes: two if all fit, else four."""
    return 2 if max(vocabulary_size - 1, end or 0) < 1 << 16 else 4


def token_serializer(vocabulary: str, text_col: str = "text", end: int | None = None) -> Callable[[pa.RecordBatch], Iterator[bytes]]:
    """A function that gives the ids of each text of a batch, for ``records.write_records``."""
    state: list[TokenEncoder] = []

    def serialize(batch: pa.RecordBatch) -> Iterator[bytes]:
        if not state:
            state.append(TokenEncoder(vocabulary, end))
        yield from state[0].encode_all(batch.column(text_col))

    return serialize


def read_ids(records: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The ids in each record, as unsigned 32-bit numbers."""
    return (np.frombuffer(r, dtype=f"<u{width}").astype("<u4") for r in records)


ship_with_tasks(__name__)

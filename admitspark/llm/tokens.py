"""Token counts under greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie with failure links.  Where a character doesn't
continue the current match, the failure link leads to the state reached after
taking off the longest matching pieces, and a stored number says how many
pieces that takes off.  Each word is read once, whatever its pieces.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from admitspark.tasks import ship_with_tasks

WORD_MARK = "▁"       # begins pieces that start a word
KNOWN_WORDS = 500_000      # lengths remembered by a task; forgotten together when full
PIECE_CHARS = 1 << 20


class PieceCounter:
    """Counts the pieces of words.

    ``first`` are pieces that can start a word, ``later`` those that can
    continue one.  An empty first piece is the bare word mark: it leaves the
    whole word to later pieces.  With ``by_bytes``, a character without a piece
    counts as many pieces as it has UTF-8 bytes.  Otherwise a word that can't be
    cut into pieces counts as one unknown piece.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str], by_bytes: bool = False):
        self.by_bytes = by_bytes
        self.next: list[dict[str, int]] = [{}, {}]     # node 0 starts words, node 1 continues them
        ends: set[int] = set()
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for char in piece:
                    node = self.next[node].setdefault(char, len(self.next))
                    if node == len(self.next):
                        self.next.append({})
                if node != 1:
                    ends.add(node)
        self.fail = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        if 0 in ends or by_bytes:
            self.fail[0], self.popped[0] = 1, 1 if 0 in ends else len(WORD_MARK.encode())
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                if child in ends:
                    self.fail[child], self.popped[child] = 1, 1
                else:
                    at, taken = self.fail[node], self.popped[node]
                    while at >= 0 and char not in self.next[at]:
                        taken += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[child], self.popped[child] = self.next[at][char], taken
                    elif by_bytes:
                        self.fail[child], self.popped[child] = 1, taken + len(char.encode())
                queue.append(child)
        self.known: dict[str, int] = {}

    def pieces(self, word: str) -> int:
        """Number of pieces of a word; 0 if it can't be cut into pieces."""
        follow, fail, popped = self.next, self.fail, self.popped
        node = count = 0
        for char in word:
            while char not in follow[node]:
                if node == 1 and self.by_bytes:
                    count += len(char.encode())
                    break
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 0
            else:
                node = follow[node][char]
        while node != 1:
            count += popped[node]
            node = fail[node]
            if node < 0:
                return 0
        return count

    def count(self, text: str | None) -> tuple[int, int]:
        """(pieces, unknown words) of a whole text, whose words are cut at white space."""
        total = unknown = at = 0
        text = text or ""
        while at < len(text):
            end = at + PIECE_CHARS
            while end < len(text) and not text[end].isspace():
                end += 1
            for word, uses in Counter(text[at:end].split()).items():
                size = self.known.get(word)
                if size is None:
                    if len(self.known) >= KNOWN_WORDS:
                        self.known.clear()
                    size = self.known[word] = self.pieces(word)
                total += uses * (size or 1)
                unknown += uses * (size == 0)
            at = end
        return total, unknown


def read_pieces(path: str) -> tuple[list[str], list[str], bool]:
    """(first, later, by_bytes) of a SentencePiece model file, as ``PieceCounter`` takes them.

    Pieces with a word mark can also continue a word, where the text itself
    holds that character.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usable = [model.id_to_piece(i) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [p[1:] for p in usable if p.startswith(WORD_MARK)], usable, any(model.is_byte(i) for i in ids)


def token_count(text: Column | str, first: list[str], later: list[str], by_bytes: bool = False) -> Column:
    """Struct ``tokens``, ``unknown`` (words without a way to cut them) per whole text; zeros for null."""
    state: list[PieceCounter] = []

    @F.arrow_udf("tokens long, unknown long")
    def count(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(PieceCounter(first, later, by_bytes))
        found = [state[0].count(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                          ["tokens", "unknown"])

    return count(text)


ship_with_tasks(__name__)

"""Exact BPE encoding by longest matches with backtracking, and decoding by an offset table.

Merging pairs by rank is quadratic in a naive form. The same result follows from
matches: a sequence of tokens is the BPE encoding of a word exactly when each two
neighbours are the encoding of their joined text. So an Aho-Corasick automaton
finds all tokens of a word, the encoder takes the longest one that is compatible
with the one before, and steps back where none fits. As a prefix has one encoding
only, a position that failed is never tried again, and time is linear in the word.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.pretokens import Encodings, Remembered, gathered, is_plain, latin_spelling, load_tokenizer, slices

WORD_END = "\n"  # stands for the vocabulary's word-end suffix; no token holds a line feed
PAIR_BYTES = 18 << 20  # of known pairs in each Python worker
BYTES_AT_ONCE = 2 << 20  # of text that is encoded together


class WordBpe:
    """Encoder and decoder of a JSON tokenizer with a word-end suffix and no decoder of its own.

    Normalisation and the split into words are the tokenizer's; merging is done here.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.suffix = spec["model"]["end_of_word_suffix"]
        marked = lambda t: t[:-len(self.suffix)] + WORD_END if t.endswith(self.suffix) else t
        self.ids = {marked(t): i for t, i in spec["model"]["vocab"].items()}
        self.texts = {i: t for t, i in self.ids.items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(marked(a), marked(b)): rank for rank, (a, b) in enumerate(merges)}
        self.made = {self.texts[self.ids[a + b]]: (a, b) for a, b in self.ranks}
        # Training makes each token in one way, after its parts. Other tables of merges are followed step by step.
        self.trained = len(self.made) == len(self.ranks) and all(
            rank > max(map(self._made_at, parts)) for parts, rank in self.ranks.items())
        self.spelling = latin_spelling(self.tokenizer)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            if self._merged(text) == [text]:
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.compatible = Remembered(self._stay_apart, PAIR_BYTES)
        self.known = Encodings(self._encode_stretch, list(self.special))
        names = {**spec["model"]["vocab"], **self.special}
        pieces = [b""] * (max(names.values()) + 1)
        for text, i in names.items():
            pieces[i] = text.encode() + b" "
        self.pieces = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(p) for p in pieces])
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def _merged(self, text: str) -> list[str]:
        """BPE by its definition; used for single tokens, and for pairs if the merges are in no order of training."""
        parts = list(text)
        if len(parts) > 1 and parts[-1] == WORD_END:
            parts[-2:] = [parts[-2] + WORD_END]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), k) for k, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _made_at(self, token: str) -> int:
        return self.ranks[self.made[token]] if token in self.made else -1

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens are the encoding of their joined text, so that nothing merges across their border.

        From the last merge back to the first, this takes apart the tokens beside the border. Two that stood there
        together merged if their rank came before the next merge of either; of equal ranks the left one comes first."""
        a, b = self.texts[pair[0]], self.texts[pair[1]]
        if not self.trained or b == WORD_END:
            return self._merged(a + b) == [a, b]
        next_a = next_b = len(self.ranks)
        while True:
            rank = self.ranks.get((a, b), len(self.ranks))
            if rank < next_a and rank <= next_b:
                return False
            made_a, made_b = self._made_at(a), self._made_at(b)
            if made_a > made_b:
                next_a, a = made_a, self.made[a][1]
            elif made_b >= 0:
                next_b, b = made_b, self.made[b][0]
            else:
                return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word, given in the tokenizer's byte alphabet."""
        word += WORD_END
        options: list[list[tuple[int, int]]] = [[] for _ in word]
        for last, token in self.automaton.iter(word):
            options[last - token[1] + 1].append(token)
        path: list[tuple[int, int]] = []  # ids and sizes
        at = 0
        while at < len(word):
            left = options[at]
            while left:
                token = left.pop()  # the longest that is left
                if not path or self.compatible[path[-1][0], token[0]]:
                    path.append(token)
                    at += token[1]
                    break
            else:
                at -= path.pop()[1]
        return tuple([i for i, _ in path])

    def _encode_stretch(self, stretch: str) -> bytes:
        ids: list[int] = []
        for part in self.special_pattern.split(stretch) if self.special_pattern else [stretch]:
            if part in self.special:
                ids.append(self.special[part])
            elif is_plain(part):
                ids += self.encode_word(part.translate(self.spelling))
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part)
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self.encode_word(word)
        return array("I", ids).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts joined by spaces, in UTF-8."""
        return gathered(self.pieces, self.offsets[ids], self.sizes[ids])[:-1].tobytes()


@cache
def loaded(tokenizer_file: str) -> WordBpe:
    """The encoder of a file, built once in each Python worker and kept for its next tasks."""
    return WordBpe(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str, *kept: str) -> DataFrame:
    """(doc_id, ids binary, decoded string): token ids as little-endian unsigned 32-bit integers, and their text.

    The columns of `docs` named in `kept` follow as they are.

    Null and empty texts give no ids and an empty text. Each row is encoded on its own,
    so repeated rows give repeated results; an empty table gives none.
    """
    def rows(bpe: WordBpe, ids: np.ndarray) -> tuple:
        return ids.tobytes(), bpe.decode(ids).decode()

    return _encoded(docs, tokenizer_file, rows, "ids binary, decoded string", *kept)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what `encode_documents` gives, as digests made in the same task."""
    def rows(bpe: WordBpe, ids: np.ndarray) -> tuple:
        return len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

    return _encoded(docs, tokenizer_file, rows, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encoded(docs: DataFrame, tokenizer_file: str, values: Callable[[WordBpe, np.ndarray], tuple], columns: str,
             *kept: str) -> DataFrame:
    """doc_id, `columns`, which `values` makes of each document's ids, and the columns of `docs` named in `kept`."""
    names = ["doc_id", *(c.split()[0] for c in columns.split(", ")), *kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(tokenizer_file)
        for part in slices(batches, BYTES_AT_ONCE):
            ids, ends = bpe.known.encode(part.column(1))
            made = [values(bpe, own) for own in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*made)), *part.columns[2:]], names)

    schema = ", ".join([f"doc_id long, {columns}", *(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *kept).mapInArrow(run, schema)

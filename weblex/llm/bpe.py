"""Byte-pair encoding by guess and check, and its decoding.

A word is first cut greedily into the longest tokens of the vocabulary.
Merging pair by pair would give the same cut exactly if every two adjacent
tokens are *compatible*: no merge that ranks early enough joins something
across their border.  That is tested for all distinct pairs of a batch at
once, and only the words that fail are merged step by step.

Why pairs suffice: a merge across a border needs the piece that ends there
and the piece that starts there, and both come from the two tokens beside
it alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.llm.shared import PieceEncoder, text_slices

#: Added to the code point of a word's last letter: there it is another
#: symbol.  The letters that stand for bytes all have smaller code points.
LAST = 0x1000
NEVER = np.iinfo(np.int64).max


class Bpe:
    """A BPE tokenizer whose words end in a suffix and never hold white space.

    ``tokenizer_json`` is the text of a tokenizer file.  Its normalizer and
    pre-tokenizer cut texts into words as they stand; the merging is done here.
    """

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.suffix = spec["model"]["end_of_word_suffix"]
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        library = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.symbols = {self._marked(token): i for token, i in vocab.items()}
        self.longest = ahocorasick.Automaton()
        for token, i in self.symbols.items():
            self.longest.add_word(token, i)
        self.longest.make_automaton()
        self.sizes = np.zeros(len(self.tokens), np.int64)
        self.sizes[list(self.symbols.values())] = [len(token) for token in self.symbols]

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.width = len(self.tokens)
        # Of each token: the rank of the merge that makes it, and its two parts.
        self.made = np.full(self.width, -1, np.int64)
        self.left, self.right = np.arange(self.width), np.arange(self.width)
        parts = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.left[parts[:, 2]], self.right[parts[:, 2]] = parts[:, 0], parts[:, 1]
        self.made[parts[:, 2]] = np.arange(len(parts))
        keys = parts[:, 0] * self.width + parts[:, 1]
        self.ranks = np.argsort(keys)
        self.keys, self.wholes = keys[self.ranks], parts[self.ranks, 2]
        self.letters = np.zeros(2 * LAST, np.int64)
        for token, i in self.symbols.items():
            if len(token) == 1:
                self.letters[ord(token)] = i

    def _marked(self, token: str) -> str:
        """A token with its last letter changed instead of the suffix."""
        if token.endswith(self.suffix) and token != self.suffix:
            token = token[:-len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    def lookup(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of the merge of each pair (NEVER if there is none) and what it makes."""
        key = a * self.width + b
        i = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[i] == key, self.ranks[i], NEVER), self.wholes[i]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between tokens ``a`` and ``b`` alone.

        The two tokens are taken apart again in reverse order of merging, so
        that ``x`` and ``y`` are the pieces which met at the border at one
        time.  They would have merged if their merge ranks before those that
        took each of them up; of equal merges the one further left is first.
        """
        good = np.ones(len(a), bool)
        at, x, y = np.arange(len(a)), a.copy(), b.copy()
        x_gone, y_gone = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            rank, _ = self.lookup(x, y)
            crossed = (rank < x_gone) & (rank <= y_gone) & (rank != NEVER)
            good[at[crossed]] = False
            made_x, made_y = self.made[x], self.made[y]
            go = ~crossed & ((made_x >= 0) | (made_y >= 0))
            undo_x = made_x > made_y
            x_gone, y_gone = np.where(undo_x, made_x, x_gone)[go], np.where(undo_x, y_gone, made_y)[go]
            x, y = np.where(undo_x, self.right[x], x)[go], np.where(undo_x, y, self.left[y])[go]
            at = at[go]
        return good

    def merge(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words given as the ids of their letters, by merging the
        best pairs again and again; ``word`` numbers the word of each id.

        All words take each step together.  A step joins every pair of the
        lowest rank in its word; in a run such as ``a a a``, from the left.
        """
        done = [(ids[:0], word[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            rank, whole = self.lookup(ids, np.append(ids[1:], 0))
            rank[np.append(starts[1:], len(ids)) - 1] = NEVER
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            stay = best != NEVER
            done.append((ids[~stay], word[~stay]))
            hit = np.flatnonzero((rank == best) & stay)
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, hit, 0))
            hit = hit[(hit - run) % 2 == 0]
            ids[hit] = whole[hit]
            stay[hit + 1] = False
            ids, word = ids[stay], word[stay]
        return np.concatenate([i for i, _ in done]), np.concatenate([w for _, w in done])

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in the letters that stand for bytes, and where each word's begin.

        The second array has one more entry, for the end.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").copy()
        letters[ends - 1] += LAST
        end, ids = np.array(list(self.longest.iter_long(letters.tobytes().decode("utf-32-le"))), np.int64).T
        word = np.searchsorted(ends, end, "right")
        # A guess must cover its word; a token never reaches into the next.
        good = np.bincount(word, self.sizes[ids], len(words)) == lengths
        inside = np.flatnonzero(word[:-1] == word[1:])
        pairs, back = np.unique(ids[inside] * self.width + ids[inside + 1], return_inverse=True)
        good[word[inside[~self.compatible(pairs // self.width, pairs % self.width)[back]]]] = False
        again = ~np.repeat(good, lengths)
        exact, exact_word = self.merge(self.letters[letters[again]], np.repeat(np.arange(len(words)), lengths)[again])
        keep = good[word]
        ids, word = np.concatenate([ids[keep], exact]), np.concatenate([word[keep], exact_word])
        order = np.argsort(word, kind="stable")
        return ids[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of texts without ASCII white space, as 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        plain = []
        for k, piece in enumerate(pieces):
            if self.special_pattern and self.special_pattern.search(piece):
                parts = self.special_pattern.split(piece)
                out[k] = b"".join(np.int32(self.special[p]).tobytes() if p in self.special
                                  else self._texts([p])[0] for p in parts if p)
            elif piece.isascii() or len(piece.split()) == 1:
                plain.append(k)
            else:
                out[k] = self._texts([piece])[0]
        for k, ids in zip(plain, self._texts([pieces[k] for k in plain]), strict=True):
            out[k] = ids
        return out

    def _texts(self, texts: list[str]) -> list[bytes]:
        """Ids of texts; if there are several, none may hold white space."""
        if not texts:
            return []
        normal = self.normalize("\n".join(texts))
        found = self.split(normal)
        if not found:
            return [b""] * len(texts)
        ids, starts = self.words([w for w, _ in found])
        ids = ids.astype("<i4").tobytes()
        if len(texts) == 1:
            return [ids]
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), "<u4") == 0x20)
        text = np.searchsorted(spaces, np.fromiter((at for _, (at, _) in found), np.int64, len(found)))
        cuts = (4 * starts[np.searchsorted(text, np.arange(len(texts) + 1))]).tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids: their tokens, joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pa.array(self.tokens).take(ids.values)), " ")


def encode_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` (the token ids of each whole text) and ``decoded``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null text is empty and has no ids; repeated rows are encoded alike.
    Tokenizer files with a decoder of their own are refused: here tokens are
    decoded as they stand in the vocabulary.
    """
    if json.loads(tokenizer_json).get("decoder"):
        raise ValueError("only tokenizers without a decoder are supported")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe(tokenizer_json)
        texts = PieceEncoder(bpe.pieces, max_pieces=600_000)
        for batch in text_slices(batches, "text"):
            ids = texts(batch["text"])
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], lists, bpe.decode(lists)], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """Per document its number of ids, and digests of the ids and the decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

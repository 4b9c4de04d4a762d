"""Token counts that follow edits without encoding a document again.

A document is cut into segments of about a thousand characters, at places
where the tokenizer's pre-tokens can't reach across: between a character that
isn't white space and a space or line end.  A segment tree holds the sums of
characters and tokens below each node.  An edit touches the segments that
hold the text before, within and after it; only these are encoded again, and
the sums above them follow.

Defined results: a NULL text has no tokens; an edit beyond the end of the text
appends; a NULL insertion inserts nothing; rows that repeat an id together
with its text share one tree; rows that repeat only the id get the same edits
each; documents without edits are left out of a recount.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeq.llm.common import materialise, text_of

# The split into pre-tokens that belongs to the byte-level vocabularies.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = 1000
# Runs of white space, as the rules above see it, that are too long for them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
CUT = re.compile(r"(?<=\S)(?=[ \n])")
EDITS = "array<struct<start:int,removed:int,inserted:string>>"


def default_vocabulary() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=2)
def _encodings(vocabulary: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """Encodings of texts, and of single pre-tokens."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tuple(tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PRE_TOKENS, "(?s).+"))


def count_tokens(text: str, vocabulary: str) -> int:
    """The number of tokens; a long run of white space is split off first, less the last character if a word follows."""
    texts, pre_tokens = _encodings(vocabulary)
    total, start = 0, 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        total += len(texts.encode_ordinary(text[start:blank.start()])) + len(pre_tokens.encode_ordinary(text[blank.start():end]))
        start = end
    return total + len(texts.encode_ordinary(text[start:]))


def segments(text: str) -> list[str]:
    """The text in pieces of at least SEGMENT characters, cut only where no pre-token can reach across."""
    out, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + SEGMENT)
        end = cut.start() if cut else len(text)
        out.append(text[start:end])
        start = end
    return out


class TokenTree:
    """Sums of characters and tokens over the segments of one text.

    Node 1 is the root, the children of ``i`` are ``2i`` and ``2i + 1``, and the segments are the last half.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_leaves(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        width = 1 << max(0, len(chars) - 1).bit_length()
        sums = []
        for leaves in (chars, tokens):
            nodes = [0] * width + leaves + [0] * (width - len(leaves))
            for i in range(width - 1, 0, -1):
                nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
            sums.append(nodes)
        return cls(*sums)

    @classmethod
    def of_text(cls, text: str, vocabulary: str) -> TokenTree:
        parts = segments(text)
        return cls.of_leaves([len(p) for p in parts], [count_tokens(p, vocabulary) for p in parts])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The segment that holds a character, and where it begins; the last one for the end of the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more, further = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more
            self.tokens[leaf] += further
            leaf //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, vocabulary: str) -> tuple[str, int]:
        """Apply one edit; returns the new text and how many characters were encoded again."""
        start = max(0, min(start, len(text)))
        end = max(start, min(start + removed, len(text)))
        # The characters next to the edit stay, so both cuts around the region stay valid.
        first, begin = self.leaf_at(start - 1)
        last, last_begin = self.leaf_at(end)
        region = text[begin:start] + inserted + text[end:last_begin + self.chars[last]]
        changed = text[:begin] + region + text[last_begin + self.chars[last]:]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
        if len(region) <= 8 * SEGMENT:
            self._set(first, len(region), count_tokens(region, vocabulary))
        else:  # too much for one segment: cut it up again, and count nothing else anew
            parts, width = segments(region), len(self.chars) // 2
            before, after = slice(width, first), slice(last + 1, None)
            self.__dict__.update(vars(TokenTree.of_leaves(
                self.chars[before] + [len(p) for p in parts] + self.chars[after],
                self.tokens[before] + [count_tokens(p, vocabulary) for p in parts] + self.tokens[after])))
        return changed, len(region)


def token_trees(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_tokens`` and the tree (``chars``, ``tokens``) of each document."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [TokenTree.of_text(text.as_py(), path) for text in batch.column("text")]
            sums = [pa.array([getattr(t, c) for t in trees], pa.list_(pa.int32())) for c in ("chars", "tokens")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array([t.tokens[1] for t in trees], pa.int64()), *sums],
                ["doc_id", "text_hash", "n_tokens", "chars", "tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64(text_of()).alias("text_hash"), text_of().alias("text"))
            .mapInArrow(run, "doc_id long, text_hash long, n_tokens long, chars array<int>, tokens array<int>"))


def recount(docs: DataFrame, trees: DataFrame, edits: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts after ``edits`` (``doc_id``, and ``edits`` with start, removed and inserted).

    All edits of a document refer to its text before any of them and don't
    overlap.  Returns the old and new number of tokens, the number of
    characters that had to be encoded, and the updated tree.
    """
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                tree, text, encoded = TokenTree(row.chars.tolist(), row.tokens.tolist()), row.text, 0
                for edit in sorted(row.edits, key=lambda e: -e["start"]):
                    text, n = tree.edit(text, edit["start"], edit["removed"], edit["inserted"] or "", path)
                    encoded += n
                out.append((row.doc_id, row.n_tokens, tree.tokens[1], encoded, tree.chars, tree.tokens))
            yield pd.DataFrame(out, columns=["doc_id", "tokens_before", "n_tokens", "chars_encoded", "chars", "tokens"])

    unique = trees.dropDuplicates(["doc_id", "text_hash"]).withColumnRenamed("doc_id", "of").withColumnRenamed("text_hash", "of_hash")
    wanted = materialise(edits.select(F.col("doc_id").alias("of"), F.col("edits").cast(EDITS)).join(unique, "of"), "edited-trees")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text_of()).alias("text_hash"), text_of().alias("text"))
    return (texts.join(wanted, (F.col("doc_id") == F.col("of")) & (F.col("text_hash") == F.col("of_hash")))
            .select("doc_id", "text", "edits", "n_tokens", "chars", "tokens")
            .mapInPandas(run, "doc_id long, tokens_before long, n_tokens long, chars_encoded long, chars array<int>, tokens array<int>"))

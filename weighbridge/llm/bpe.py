"""Byte-level BPE encoding using a trie of distinct words, and the corresponding decoding.

Dropping the last token of a BPE encoding leaves the encoding of the remaining bytes. The state of a prefix is
therefore just its last token: the unique token that ends the prefix and has no merge across its boundary with the
preceding token (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each task inserts its uncached
words into a trie, traverses it depth first and computes that token once per node, however many words share the node.
No shuffle is needed.

Encoding and decoding both return one row per input row, so empty input gives empty output. A null text or id list is
treated as empty. Texts are never truncated.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from weighbridge.llm.arrays import list_lengths, to_list_array
from weighbridge.llm.batches import batch_column
from weighbridge.llm.pieces import MAX_CACHED_PIECES, Pieces, supports_presplitting

_ID_TYPE = np.dtype(np.intc)
# Sentinel ranks: one for single-byte tokens, which precede every merge, and one for pairs that never merge.
_GIVEN, _NEVER = -1, 2**31


def encode(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add `token_ids` for the full `text`, matching the tokenizers library's output for the given `.json` file.

    No special tokens are added, but any that appear in the text are encoded as their ids.
    """
    encoder = Encoder(Vocabulary(tokenizer_path))
    return documents.withColumn(
        "token_ids", batch_column(documents, encoder.encode, "array<int>", "text")
    )


def decode(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 becomes the replacement character.
    """
    return df.withColumn(
        "decoded",
        batch_column(
            df, _make_decoder(Vocabulary(tokenizer_path)), "string", "token_ids"
        ),
    )


def encode_with_round_trip_check(
    documents: DataFrame, tokenizer_path: str | Path
) -> DataFrame:
    """Like `encode`, but also check in the same task that the ids decode to the text, flagged as `round_trips`."""
    vocabulary = Vocabulary(tokenizer_path)
    encoder = Encoder(vocabulary)
    decoder = _make_decoder(vocabulary)

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        token_ids = encoder.encode(texts)
        round_trips = pc.equal(decoder(token_ids), texts.fill_null(""))
        return pa.StructArray.from_arrays(
            [token_ids, round_trips], ["token_ids", "round_trips"]
        )

    result_struct = batch_column(
        documents,
        encode_and_verify,
        "token_ids array<int>, round_trips boolean",
        "text",
    )
    encoded = documents.withColumn("token_ids", result_struct)
    return encoded.withColumns(
        {name: encoded["token_ids"][name] for name in ("token_ids", "round_trips")}
    )


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not supports_presplitting(config)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        ids = model["vocab"]
        char_to_byte = _build_char_to_byte_map()
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            idx: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, idx in ids.items()
        }
        id_to_bytes |= {idx: content for content, idx in self.special.items()}
        self.spellings = [
            id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)
        ]

        # For each token, the rank of the merge that produces it and the pair of tokens merged.
        self.rank = [_GIVEN] * len(self.spellings)
        self.halves = [(0, 0)] * len(self.spellings)
        self.merges: dict[tuple[int, int], int] = {}
        self.by_spelling = {
            bytes([byte]): ids[chr(code_point)]
            for code_point, byte in char_to_byte.items()
        }
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_merge(rank, ids[left], ids[right], ids[left + right])

    def _add_merge(self, rank: int, left: int, right: int, token: int) -> None:
        """Register a merge if it is reachable: earlier merges must encode the token's bytes as exactly this pair."""
        if (
            self.spellings[left] not in self.by_spelling
            or self.spellings[right] not in self.by_spelling
        ):
            raise ValueError(f"merge {rank} uses a token that no earlier merge makes")
        if self.stay_apart(left, right):
            self.rank[token], self.halves[token] = rank, (left, right)
            self.merges[left, right] = rank
            self.by_spelling[self.spellings[token]] = token

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse rank order. At each step, the pair at the boundary must not have a merge that
        would take priority over the one just undone.
        """
        rank = self.rank
        merge_pairs = self.halves
        rank_limit = _NEVER
        while self.merges.get((left, right), _NEVER) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = merge_pairs[left][1]
            elif rank[right] > _GIVEN:
                # Merges of equal rank apply left to right, so the one at the boundary takes priority.
                rank_limit = rank[right] + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False


class Encoder:
    """Encodes one task's batches, with a bounded cache of encoded pieces shared between batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        special_pattern = b"|".join(
            map(re.escape, sorted(vocabulary.special, key=len, reverse=True))
        )
        self._special = re.compile(b"(%s)" % (special_pattern or b"(?!)"))
        self._splitter = ByteLevel(add_prefix_space=False)
        self._encoded: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        cache = self._encoded
        if not cache or len(cache) > MAX_CACHED_PIECES:
            cache.clear()
            cache.update(
                (text, array("i", [token]).tobytes())
                for text, token in self._vocabulary.special.items()
            )

        pieces = Pieces(texts)
        uncached = {piece for piece in pieces.distinct if piece not in cache}
        splits = {
            piece: self._words(piece)
            for piece in uncached
            if not piece.removeprefix(b" ").decode().isalpha()
        }
        words = uncached.difference(splits).union(*splits.values())
        cache.update(self._walk(_Trie(word for word in words if word not in cache)))
        cache.update(
            {piece: b"".join(map(cache.get, parts)) for piece, parts in splits.items()}
        )

        packed_ids = list(map(cache.get, pieces.distinct))
        lengths = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // _ID_TYPE.itemsize
        )
        ids_per_piece = to_list_array(
            np.frombuffer(b"".join(packed_ids), _ID_TYPE), lengths
        )
        return to_list_array(
            ids_per_piece.take(pieces.codes).flatten(), pieces.totals(lengths)
        )

    def _words(self, piece: bytes) -> list[bytes]:
        """Pre-tokenize a piece into special tokens and words. Merges never cross a word boundary."""
        words = []
        for part in self._special.split(piece):
            if part in self._vocabulary.special:
                words.append(part)
            else:
                text = part.decode()
                words += [
                    text[start:end].encode()
                    for _, (start, end) in self._splitter.pre_tokenize_str(text)
                ]
        return words

    def _walk(self, trie: _Trie) -> Iterator[tuple[bytes, bytes]]:
        """Yield each word in the trie with its packed token ids.

        Child nodes reuse the state computed along the path from the root: for each depth, the last token of that
        prefix and the depth at which the token starts.
        """
        lookup_token = self._vocabulary.by_spelling.get
        is_valid_pair = self._stay_apart
        last, starts = [_GIVEN], [0]
        for word, shared_depth in trie.depth_first():
            del last[shared_depth + 1 :], starts[shared_depth + 1 :]
            start = starts[shared_depth]
            for depth in range(shared_depth + 1, len(word) + 1):
                # The last token usually extends the parent's by one byte. Otherwise it tends to be short.
                fallback = depth
                while (token := lookup_token(word[start:depth])) is None or (
                    start and not is_valid_pair(last[start], token)
                ):
                    start = fallback = fallback - 1
                last.append(token)
                starts.append(start)
            tokens, depth = array("i"), len(word)
            while depth:
                tokens.append(last[depth])
                depth = starts[depth]
            yield word, tokens[::-1].tobytes()

    @cached_property
    def _stay_apart(self) -> Callable[[int, int], bool]:
        return lru_cache(MAX_CACHED_PIECES // 4)(self._vocabulary.stay_apart)


class _Trie:
    """A trie whose nodes map the next byte to a child. A subtree with a single word is stored as that word."""

    def __init__(self, words: Iterable[bytes]) -> None:
        self._root: dict = {}
        for word in words:
            self.insert(word)

    def insert(self, word: bytes) -> None:
        """Insert a word. A word that ends at an internal node is stored there under the empty byte string."""
        node, depth = self._root, 1
        while (child := node.setdefault(word[depth - 1 : depth], word)) != word:
            if isinstance(child, bytes):
                child = node[word[depth - 1 : depth]] = {
                    child[depth : depth + 1]: child
                }
            node, depth = child, depth + 1

    def depth_first(self) -> Iterator[tuple[bytes, int]]:
        """Yield each word depth first, with the depth of its lowest common ancestor with the previous word."""
        stack = [(0, child) for child in self._root.values()]
        shared_depth = 0
        while stack:
            parent_depth, node = stack.pop()
            shared_depth = min(shared_depth, parent_depth)
            if isinstance(node, bytes):
                yield node, shared_depth
                shared_depth = parent_depth
            else:
                stack += [(parent_depth + 1, child) for child in node.values()]


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible Latin-1 maps to itself, and 256 onwards to the rest in order."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {byte: byte for byte in visible} | dict(enumerate(remapped, start=256))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.StringArray]:
    return partial(_decode, pa.array([*vocabulary.spellings, b""], pa.binary()))


def _decode(spellings: pa.BinaryArray, token_ids: pa.ListArray) -> pa.StringArray:
    unknown_id = len(spellings) - 1
    ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
    tokens = spellings.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    joined = pc.binary_join(to_list_array(tokens, list_lengths(token_ids)), b"")
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )

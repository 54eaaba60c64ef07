"""Byte-pair encoding and decoding for vocabularies that mark word ends and drop whitespace.

Every merge produces a vocabulary token. If two adjacent bytes never occur next to each other in
any token, no merge can span them, so the word can safely be split there. The resulting fragments
are deduplicated and encoded independently, and their token ids are concatenated.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from firsttry.llm.batches import (
    binary_array,
    bounded_slices,
    to_byte_buffer,
    list_array,
    map_text_chunks,
    lengths_to_offsets,
    run_starts,
)
from firsttry.llm.corpus import select_texts
from firsttry.workspace import ship_package

# Larger chunks contain more duplicate words, which are encoded only once.
_CHUNK_BYTES = 1 << 22
# Sentinel appended to the last fragment of a word. This byte never occurs in valid UTF-8.
_WORD_END = 0xFF
# Characters whose case, class and composition are the same in all Unicode versions.
_PLAIN_LATIN = r"^[\x21-\x7E\xA1-\x{12F}]*$"
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """BPE lookup tables loaded from a JSON file in the ``tokenizers`` library format."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix")
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends."
            )
        vocab = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._word_pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        splitter_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        splitter_spec["pre_tokenizer"] = spec["pre_tokenizer"]["pretokenizers"][0]
        self._splitter = Tokenizer.from_str(json.dumps(splitter_spec))

        alphabet = _byte_level_alphabet()
        self._byte_ids = np.array(
            [[vocab[x + end] for x in alphabet] for end in ("", suffix)]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._joinable = np.zeros((256, 256), bool)
        for token in vocab.keys() - self._special.keys():
            token_bytes = [char_to_byte[char] for char in token.removesuffix(suffix)]
            for pair in zip(token_bytes, token_bytes[1:]):
                self._joinable[pair] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings map to their special token ids."""
        for token in self._special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        segments = pc.ascii_split_whitespace(texts)
        distinct = segments.flatten().dictionary_encode()
        words = self._split_words(distinct.dictionary)
        segment_ids = _concatenate_lists(
            self._encode_words(words.flatten()), words.offsets
        )
        special_idx = pc.index_in(
            distinct.dictionary, pa.array(list(self._special), texts.type)
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], segment_ids.type
        )
        segment_ids = pc.coalesce(special_ids.take(special_idx), segment_ids)
        return _concatenate_lists(segment_ids.take(distinct.indices), segments.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens. Raises on an unknown id."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            list_array(self._tokens.take(ids.flatten()), offsets), " "
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that no token contains."""
        return ~self._joinable[data[:-1], data[1:]]

    def _split_words(self, segments: pa.Array) -> pa.ListArray:
        """Normalise segments delimited by ASCII whitespace and pre-tokenize them into words."""
        is_latin = pc.match_substring_regex(segments, _PLAIN_LATIN).to_numpy(
            zero_copy_only=False
        )
        joined = "".join(
            f"{seg} "
            for seg in segments.filter(is_latin).to_numpy(zero_copy_only=False)
        )
        matches = pa.array(
            regex.findall(f" |{self._word_pattern}", joined.lower()), pa.string()
        )
        is_space = pc.equal(matches, " ").to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(is_space)
        latin_words = list_array(
            matches.filter(~is_space), np.append(0, ends - np.arange(len(ends)))
        )

        normalize = self._splitter.normalizer.normalize_str
        split = self._splitter.pre_tokenizer.pre_tokenize_str
        other_words = [
            [x for x, _ in split(normalize(seg))]
            for seg in segments.filter(~is_latin).tolist()
        ]
        order = (
            np.where(
                is_latin, np.cumsum(is_latin), len(latin_words) + np.cumsum(~is_latin)
            )
            - 1
        )
        return pa.concat_arrays(
            [latin_words, pa.array(other_words, latin_words.type)]
        ).take(order)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.forced_cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.cumsum(is_boundary)[offsets] - 1
        terminated = np.insert(data, offsets[1:], _WORD_END)
        fragment_offsets = np.flatnonzero(np.insert(is_boundary, offsets[1:], False))
        fragments = binary_array(terminated, fragment_offsets).dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return _concatenate_lists(ids, word_offsets)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments in rounds, applying each one's lowest-rank merge wherever it matches."""
        data, offsets = to_byte_buffer(fragments)
        is_word_end = data == _WORD_END
        pos = np.flatnonzero(~is_word_end)
        frag_idx = np.repeat(np.arange(len(fragments)), np.diff(offsets))[pos]
        ids = self._byte_ids[
            np.append(is_word_end, False)[pos + 1].astype(np.intp), data[pos]
        ]
        result = np.full(len(data), -1, np.int32)
        no_merge_rank = len(self._merged)
        rank = np.full(len(ids), no_merge_rank, np.int32)
        stale = np.flatnonzero(frag_idx[1:] == frag_idx[:-1])
        while len(ids):
            pairs = ids[stale] << 32 | ids[stale + 1]
            rank[stale] = pc.index_in(pairs, self._pairs).fill_null(no_merge_rank)
            starts = run_starts(frag_idx)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids))
            )
            active = min_rank < no_merge_rank
            result[pos[~active]] = ids[~active]
            left = _drop_overlapping_positions(
                np.flatnonzero(active & (rank == min_rank))
            )
            ids[left], active[left + 1] = self._merged[rank[left]], False
            rank[left] = -1
            ids = ids[active]
            frag_idx = frag_idx[active]
            pos = pos[active]
            rank = rank[active]
            is_merged = rank < 0
            rank[is_merged] = no_merge_rank
            stale = np.flatnonzero(
                (is_merged[1:] | is_merged[:-1]) & (frag_idx[1:] == frag_idx[:-1])
            )
        return list_array(result[result >= 0], lengths_to_offsets(result >= 0)[offsets])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without padding or truncation.

    Null, empty and blank texts yield no tokens. Duplicate rows and rows with a null ``doc_id``
    are encoded too.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], vocab_bc.value.encode(chunk["text"])]

    return map_text_chunks(
        select_texts(docs), encode_chunk, "doc_id long, ids array<int>", _CHUNK_BYTES
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, which is empty when ``ids`` is null."""
    ship_package(encoded.sparkSession)
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_ids(ids: pa.Array) -> pa.Array:
        sizes = 4 * ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [vocab_bc.value.decode(ids[chunk]) for chunk in bounded_slices(sizes)]
        )

    return encoded.select(
        "doc_id", "ids", arrow_udf(decode_ids, "string")("ids").alias("text")
    )


def _is_supported(spec: dict) -> bool:
    normalizers = (spec["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        bool(spec["model"].get("end_of_word_suffix"))
        and [step["type"] for step in normalizers] == ["NFC", "Replace", "Lowercase"]
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and spec["decoder"] is None
    )


def _byte_level_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else an unused code point."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(unused_code_points))
        for byte in range(256)
    ]


def _concatenate_lists(
    lists: pa.ListArray, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the leftmost."""
    index = np.arange(len(positions))
    starts = run_starts(positions - index)
    return positions[
        (index - np.repeat(starts, np.diff(starts, append=len(positions)))) % 2 == 0
    ]

"""Helpers for running vectorized UDFs on text columns and tokenizing text into words or characters."""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.llm.arrays import Ragged, lengths_to_offsets, slice_by_size, hash_spans

# Word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"
SPACE = ord(" ")

# Vectorized code uses tens of bytes of memory per byte of text, so batches are processed in chunks of this size.
PART_BYTES = 1 << 19


def chunk_slices(column: pa.Array, chunk_size: int = PART_BYTES) -> Iterator[slice]:
    """Return row slices that each cover about ``chunk_size`` bytes of text, or elements for a list column."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    return slice_by_size(pc.fill_null(lengths, 0).to_numpy(), chunk_size)


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = PART_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch in chunks, sized by the first column."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_slices(columns[0], chunk_size):
                yield func(*(column[chunk] for column in columns))

    return F.arrow_udf(apply, return_type)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def word_spans(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each word in UTF-8 texts, plus per-text offsets into those arrays."""
    data = texts.values
    return texts.runs((data != SPACE) & ((data < ord("\t")) | (data > ord("\r"))))


def hash_words(texts: pa.Array) -> Ragged:
    """Tokenize each text and return the 64-bit hashes of its words."""
    data = Ragged.of_bytes(texts)
    starts, lengths, offsets = word_spans(data)
    return Ragged(hash_spans(data.values, starts, lengths), offsets)


def code_points(texts: pa.Array) -> Ragged:
    """Decode each text into Unicode code points. The input must be valid UTF-8."""
    joined = Ragged.of_bytes(texts).values.tobytes().decode()
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy()
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)
    )


def normalize_letters(texts: pa.Array) -> Ragged:
    """Lowercase each text, replace all but letters and combining marks with spaces, and pad both ends with a space."""
    empty = pa.scalar("", texts.type)
    separator = pa.scalar(" ", texts.type)
    characters = code_points(
        pc.binary_join_element_wise(empty, texts, empty, separator)
    )
    lookup = np.bincount(characters.values).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        character = chr(code_point)
        lookup[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else SPACE
        )
    return Ragged(lookup.take(characters.values), characters.offsets)

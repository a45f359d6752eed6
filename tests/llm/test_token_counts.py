"""Test recovering document offsets and lengths from flat files of concatenated token IDs."""

import random

import numpy as np
import pytest

from storelens.llm.token_counts import count_tokens, list_token_files
from storelens.sources.tables import create_small_dataframe
from tests.llm.corpora import sort_rows, with_conflicting_columns

# The separator's two bytes also appear, unaligned, across the boundary between the other two IDs.
SEPARATOR, OTHER_IDS = 0x0102, [0x0200, 0x0001]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 1 << 20)]
)
def test_lengths_round_trip_for_any_block_size(spark, tmp_path, dtype, block_tokens):
    rng = random.Random(1)
    files = {
        "plain 100%.bin": ([rng.choice([0, 1, 6, 7, 90]) for _ in range(40)], True),
        "left-open.bin": ([3, 0, 50], False),
        "no-separator.bin": ([14], False),
        "empty.bin": ([], True),
    }
    expected = []
    for name, (lengths, is_terminated) in files.items():
        ids = []
        for doc_index, length in enumerate(lengths):
            expected.append(
                (
                    name,
                    doc_index,
                    len(ids),
                    length,
                    is_terminated or doc_index < len(lengths) - 1,
                )
            )
            ids += [*rng.choices(OTHER_IDS, k=length), SEPARATOR]
        (tmp_path / name).write_bytes(
            np.array(ids if is_terminated else ids[:-1], dtype).tobytes()
        )

    counts = count_tokens(
        list_token_files(spark, str(tmp_path)),
        SEPARATOR,
        dtype,
        block_tokens,
        blocks_per_stretch=3,
    )
    assert sort_rows(
        (path.rpartition("/")[2], *rest) for path, *rest in counts.collect()
    ) == sort_rows(expected)


def test_ignores_duplicate_or_null_file_entries_and_truncated_last_token(
    spark, tmp_path
):
    path = tmp_path / "cut-short.bin"
    path.write_bytes(np.array([5, SEPARATOR], "<u2").tobytes() + b"\x07")
    listing = [(str(path), 5), (str(path), 5), (None, 5), ("/nowhere", None)]
    files = with_conflicting_columns(
        create_small_dataframe(spark, listing, "path string, length long")
    )
    assert count_tokens(files, SEPARATOR).collect() == [(str(path), 0, 0, 1, True)]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR).collect() == []
    )

from collections import defaultdict
from hashlib import sha256
from random import Random

from rentyield.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_hash_directory,
)
from rentyield.sources.store import read_published
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, ascii_lower
from tests.support import assert_same_rows


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    rng = Random(6)
    texts = [
        "".join(rng.choices("aAéÉKK ", k=rng.randint(0, 3))) for _ in range(150)
    ] + [None, *["hot"] * 75]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        make_corpus(spark, enumerate(texts)),
        index_dir=str(tmp_path),
        bucket_capacity=5,
        key_bits=6,
    )
    assert_same_rows(result_df.drop("text_hash"), expected)

    entries = read_published(spark, f"{tmp_path}/buckets").collect()
    assert (
        len(entries)
        == len({(entry.key, entry.link) for entry in entries})
        == len(ids_by_text)
    )
    assert {entry.chain_length > 1 for entry in entries} == {True, False}


def test_incremental_index_update_matches_full_rebuild(spark, tmp_path):
    def index(rows, index_dir, **kwargs):
        result_df = find_exact_duplicates(
            make_corpus(spark, rows),
            index_dir=index_dir,
            bucket_capacity=20,
            key_bits=6,
            **kwargs,
        )
        return result_df, *(
            read_published(spark, f"{index_dir}/{table}")
            for table in ("directory", "buckets")
        )

    rng = Random(9)
    rows = [
        (doc_id, "".join(rng.choices("aAbcé", k=3)))
        for doc_id in rng.sample(range(90), 90)
    ]
    initial_rows = rows[:30] + rows[:2]
    new_rows = rows[30:]
    index(initial_rows, f"{tmp_path}/grown")
    incremental_dfs = index(
        new_rows, f"{tmp_path}/grown", indexed=make_corpus(spark, initial_rows)
    )
    rebuilt_df, *tables = index(initial_rows + new_rows, f"{tmp_path}/rebuilt")
    for actual, expected in zip(
        incremental_dfs,
        [rebuilt_df.where(rebuilt_df.doc_id.isin(*dict(new_rows))), *tables],
        strict=True,
    ):
        assert sorted(map(str, actual.collect())) == sorted(
            map(str, expected.collect())
        )


def test_hash_directory_matches_sequential_insertion(spark, tmp_path):
    rng, bits, capacity = Random(7), 10, 4
    keys = list({int(rng.random() ** 2 * 2**bits) for _ in range(40)})
    depth, slots = 0, [(0, [])]
    for key in keys:
        while len((target_bucket := slots[key >> bits - depth])[1]) == capacity:
            if target_bucket[0] == depth:
                depth, slots = depth + 1, [bucket for bucket in slots for _ in range(2)]
            local_depth = target_bucket[0] + 1
            splits = [
                (
                    local_depth,
                    [k for k in target_bucket[1] if k >> bits - local_depth & 1 == bit],
                )
                for bit in (0, 1)
            ]
            slots = [
                splits[slot >> depth - local_depth & 1] if old is target_bucket else old
                for slot, old in enumerate(slots)
            ]
        target_bucket[1].append(key)

    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    directory = build_hash_directory(keys_df, str(tmp_path), capacity, bits)
    assert directory.depth == depth
    expected = [
        (slot, local_depth, slot >> depth - local_depth << bits - local_depth)
        for slot, (local_depth, _) in enumerate(slots)
    ]
    assert_same_rows(directory.slots, expected)


def test_keeps_one_row_per_text_for_edge_cases(spark):
    docs_df = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (5, "ONE ROW TWICE"),
            (7, LONG_TEXT.upper()),
            (8, LONG_TEXT + "!"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (2, 0),
        (3, 3),
        (5, 13),
        (6, 19),
        (6, 20),
        (None, 12),
        (7, len(LONG_TEXT)),
        (8, len(LONG_TEXT) + 1),
    ]
    assert_same_rows(
        deduped_df.selectExpr("doc_id", "length(text)", "kept"),
        [(*row, "extra") for row in expected],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()

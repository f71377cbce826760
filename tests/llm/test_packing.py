import json
import os
from collections import Counter, defaultdict, deque
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest
import tokenizers

from rentyield.llm import jobs
from rentyield.llm.packing import (
    PARTS_PER_TOKEN,
    RoundRobinSchedule,
    assemble_sequences,
    shuffle_within_sources,
    pack_documents,
    summarize_source_mix,
)
from rentyield.llm.token_counts import load_tokenizer
from rentyield.llm.token_ids import build_id_encoder
from rentyield.session import unless_set
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_words
from tests.support import assert_same_rows, query, collect_records

SCHEMA = "doc_id long, text string, source string"
END = 1


def _tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return build_id_encoder(load_tokenizer(_tokenizer_path()))


@pytest.fixture(scope="module")
def ids_of():
    hf_tokenizer = tokenizers.Tokenizer.from_file(_tokenizer_path())
    return lambda text: [
        *hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


def _stream(packed_df, window):
    """Return ``(doc_id, position in document, token_id)`` for each token, asserting that sequences are contiguous."""
    tokens = []
    for piece in sorted(
        collect_records(packed_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    ):
        assert divmod(len(tokens), window) == (piece["sequence_id"], piece["offset"])
        token_ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert 0 < len(token_ids) == piece["length"] <= window - piece["offset"]
        tokens += [
            (piece["doc_id"], position, token)
            for position, token in enumerate(token_ids, piece["start"])
        ]
    return tokens


def _reference_deficit_round_robin(rows, ids_of, window, weights, min_quantum):
    """Build the expected token stream with standard deficit round-robin, one token at a time."""
    weights = weights or Counter(
        source for _, text, source in rows for _ in ids_of(text)
    )
    quotas = {
        source: weight / sum(weights.values()) * window
        for source, weight in weights.items()
    }
    queue_keys = {
        source: (2,) if quota < min_quantum else (source is None, source)
        for source, quota in quotas.items()
    }
    queues = defaultdict(deque)
    quanta = Counter()
    deficits = Counter()
    stream = []
    for source, quota in quotas.items():
        quanta[queue_keys[source]] += quota
    for doc_id, text, source in rows:
        queues[queue_keys[source]] += [
            (doc_id, position, token) for position, token in enumerate(ids_of(text))
        ]
    while any(queues.values()):
        for key, queue in sorted(queues.items()):
            deficits[key] += ceil(max(quanta[key], min_quantum) * PARTS_PER_TOKEN)
            while queue and deficits[key] >= PARTS_PER_TOKEN:
                stream.append(queue.popleft())
                deficits[key] -= PARTS_PER_TOKEN
    return stream


def _make_mixed_source_rows(count=240):
    rng = Random(3)
    sources = ["hot"] * 10 + ["a"] * 5 + ["b"] * 3 + [None] * 3 + ["rare", "scarce"]
    return [
        (n, " ".join(random_words(rng, rng.choice([0, 2, 9, 40]))), rng.choice(sources))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "weights",
    [None, {"hot": 200, "a": 700, "b": 300, None: 300, "rare": 1, "scarce": 2}],
)
def test_distributed_packing_matches_reference_round_robin(
    spark, encoder, ids_of, weights
):
    docs_df = make_corpus(spark, _make_mixed_source_rows(), SCHEMA)
    grouped_rows = defaultdict(list)
    for *row, partition_id in docs_df.selectExpr(
        "doc_id", "text", "source", "spark_partition_id()"
    ).collect():
        grouped_rows[partition_id, row[2]].append(row)
    rows = [row for group in grouped_rows.values() for row in group]
    weights_df = weights and spark.createDataFrame(
        list(weights.items()), "source string, weight int"
    )
    packed_df = pack_documents(docs_df, encoder, END, 50, weights_df, least_quantum=4)
    assert _stream(packed_df, 50) == _reference_deficit_round_robin(
        rows, ids_of, 50, weights, 4
    )


def test_each_window_matches_target_mix_under_tight_limits(
    spark, encoder, tight_limits
):
    rows = _make_mixed_source_rows()
    stream = _stream(
        pack_documents(
            make_corpus(spark, rows, SCHEMA), encoder, END, 128, least_quantum=1
        ),
        128,
    )
    sources = [rows[doc_id][2] for doc_id, _, _ in stream]
    for start in range(0, len(stream) - 128, 128):
        counts = Counter(sources[start : start + 128])
        assert all(
            abs(counts[source] - 128 * total / len(stream)) < 5
            for source, total in Counter(sources).items()
        )


def test_seeded_packing_is_independent_of_input_order_and_partitioning(
    spark, encoder, ids_of
):
    rows = _make_mixed_source_rows() + [
        (None, None, "rare"),
        *[(7, "one row often", "hot")] * 30,
    ]
    docs_df = make_corpus(spark, rows, SCHEMA)
    repartitioned_df = make_corpus(spark, rows[::-1], SCHEMA).repartition(5)
    order, other_order = (
        [row[:3] for row in shuffle_within_sources(docs_df, seed).collect()]
        for seed in (1, 2)
    )
    assert order != other_order and Counter(order) == Counter(other_order) == Counter(
        rows
    )
    assert shuffle_within_sources(docs_df, 1).columns == docs_df.columns
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_df = pack_documents(
            shuffle_within_sources(repartitioned_df, 1),
            encoder,
            END,
            50,
            least_quantum=4,
        )
    assert _stream(packed_df, 50) == _reference_deficit_round_robin(
        order, ids_of, 50, None, 4
    )


def test_source_mix_counts_skipped_sequences_and_excludes_last_sequence(spark):
    pieces_df = spark.sql(
        """VALUES ('a', 0, 0, 2), ('a', 0, 0, 1), ('a', 1, 1, 4), ('a', 2, 5, 1), ('once', 0, 0, 1),
                  (NULL, 0, 0, 2), (NULL, 2, 2, 5), (NULL, 3, 0, 1), ('late', 1, 0, 2)"""
    ).toDF("source", "sequence_id", "start", "length")
    expected = [
        ("a", 2, 8, 2, 4, 3, 3.5, 4),
        ("once", 0, 1, 1, 1, None, None, None),
        (None, 3, 8, 2, 3, 0, 7 / 3, 5),
        ("late", 1, 2, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(summarize_source_mix(pieces_df), expected)
    assert summarize_source_mix(pieces_df.limit(0)).isEmpty()


def test_deficits_are_exact_at_large_token_offsets():
    schedule = RoundRobinSchedule(
        np.array([2000 * PARTS_PER_TOKEN + 12_345, 8 * PARTS_PER_TOKEN + 1]),
        np.array([4 * 10**13, 10**13]),
    )
    offsets = np.array([4 * 10**13 - 1, 10**13 - 1])
    queues = np.array([0, 1])
    rounds = schedule.round_of(offsets, queues)
    assert rounds.tolist() == [
        ((int(t) + 1) * PARTS_PER_TOKEN - 1) // int(q)
        for t, q in zip(offsets, schedule.quanta)
    ]
    assert schedule.visit(rounds, queues)[1].tolist() == schedule.backlogs.tolist()


def test_edge_case_rows_round_trip_through_padded_sequences(spark, encoder, ids_of):
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*EDGE_CASE_ROWS, (9, "a  <|endoftext|> é😀")]
    ]
    packed_df = pack_documents(make_corpus(spark, rows, SCHEMA), encoder, END)
    sequences = sorted(
        collect_records(assemble_sequences(packed_df, pad_id=0)),
        key=lambda row: row["sequence_id"],
    )
    expected = [token for _, text, _ in rows for token in ids_of(text)]
    assert [token for row in sequences for token in row["input_ids"]] == expected + [
        0
    ] * (-len(expected) % 2048)
    assert [piece["doc_id"] for piece in sequences[0]["pieces"]] == [1, 2, 3, 4]
    assert sum(len(row["pieces"]) for row in sequences) < len(rows) + len(sequences)


@pytest.mark.parametrize(("documents", "length"), [(0, None), (4, 4), (5, 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, encoder, documents, length):
    packed_df = pack_documents(
        make_corpus(spark, [(n, "", "a") for n in range(documents)], SCHEMA),
        encoder,
        END,
        16,
    )
    assert [
        len(row["input_ids"])
        for row in collect_records(assemble_sequences(packed_df, 0, 16))
    ] == [length] * bool(length)


def test_rejects_source_without_weight(spark, encoder):
    weights_df = spark.sql("SELECT 'a' AS source, 1 AS weight")
    with pytest.raises(ValueError, match="1 sources have no positive"):
        pack_documents(
            make_corpus(spark, [(1, "x", "a"), (2, "y", "b")], SCHEMA),
            encoder,
            END,
            weights=weights_df,
        )


def test_merge_rank_encoder_matches_reference_token_ids(encoder, ids_of):
    rng, encode = Random(5), encoder.start()
    tokens = [token.decode(errors="replace") for token in encoder.ranks]
    texts = [
        "".join(rng.choices([*rng.sample(tokens, 6), *" \n'\xa0s"], k=12))
        for _ in range(5000)
    ]
    texts += [
        "".join(map(chr, rng.choices(range(0xE000, 0x20000), k=2000))),
        "\n" * 1_100_001 + "x",
    ]
    assert all([*encode(text).tolist(), END] == ids_of(text) for text in texts)


def test_falls_back_to_hf_tokenizer_when_merge_ranks_are_unsupported():
    tokenizer = load_tokenizer(_tokenizer_path())
    config = json.loads(tokenizer.content)
    config["model"]["merges"].reverse()
    reordered = tokenizer._replace(content=json.dumps(config).encode())
    for unsupported in (
        reordered,
        load_tokenizer(_tokenizer_path("word_bpe_49k.json")),
    ):
        fallback = build_id_encoder(unsupported)
        hf_tokenizer = tokenizers.Tokenizer.from_buffer(unsupported.content)
        assert fallback.ranks is None
        assert (
            fallback.start()("The other").tolist()
            == hf_tokenizer.encode("The other", add_special_tokens=False).ids
        )


def test_packed_pieces_cover_each_document_exactly_once(spark, sample_dir, ids_of):
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in query(sample_dir, "FROM documents")
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    pieces = collect_records(jobs.packed_pieces(spark, sample_dir))
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        doc_id, start, length = piece["doc_id"], piece["start"], piece["length"]
        assert (start, piece["offset"]) == (
            doc_lengths[doc_id],
            sequence_lengths[piece["sequence_id"]],
        )
        assert piece["ids_crc32"] == crc32(ids_by_doc[doc_id][start : start + length])
        assert piece["doc_tokens"] == len(ids_by_doc[doc_id])
        doc_lengths[doc_id] += length
        sequence_lengths[piece["sequence_id"]] += length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()}
    assert set(list(sequence_lengths.values())[:-1]) == {2048}

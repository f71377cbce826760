"""Jobs that run the operators with production settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from rentyield.llm import (
    chat,
    conversation_repair,
    decontamination,
    exact_dedup,
    filter_audit,
    language_id,
    licenses,
    mixing,
    near_dedup,
    packing,
    token_counts,
    token_ids,
    toxicity,
    warc,
)
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates
from rentyield.sources.store import publish
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)

# A deterministic 25% of the documents is held out from training for model evaluation.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"
DEFAULT_VOCABULARY = "byte_bpe_50k"
END_ID = 1


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the effect of each context limit.

    ``vocabulary`` is the path to a tokenizer file. It defaults to the byte-level tokenizer in TOKENIZER_DIR.
    """
    tokenizer = _resolve_tokenizer(vocabulary, ".tiktoken")
    lengths = token_counts.compute_token_lengths(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return token_counts.length_histogram(lengths)


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many times each document is sampled in a source mix of the same size as the corpus."""
    sample = plan_mix(read_table(spark, data_dir, "documents"), seed)
    return sample.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training split."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"),
        fit_default_toxicity_model(spark, data_dir),
    )
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep in each group."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), index_dir=index_dir
    )
    return duplicates.drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_profiles(docs.where(f"NOT {HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score", "margin"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates (Jaccard similarity >= 0.75 on five-word shingles) into connected components."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back and return the record metadata.

    If ``output_dir`` is set, the files are kept in its ``archives`` directory and any corruption is recorded in its
    ``quarantine`` table.
    """

    def write_and_read_back() -> DataFrame:
        base_dir = output_dir or new_scratch_path(spark)
        warc.write_archives(
            read_table(spark, data_dir, "pages"), f"{base_dir}/archives"
        )
        entries = materialize(
            warc.read_archives(spark, f"{base_dir}/archives", with_payloads=False)
        )
        publish(warc.get_quarantined_gaps(entries), f"{base_dir}/quarantine")
        pages = warc.resolve_revisits(entries)
        return pages.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )

    return materialize_with_cleanup(spark, write_and_read_back)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Measure how much of each document is covered by word 13-grams from the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, index_dir).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    budget: int = 2048,
    history: int = 512,
    tokens: str | None = None,
) -> DataFrame:
    """Format the conversations as training windows with loss masks.

    ``tokens`` is a column or SQL expression giving each turn's exact token count. It defaults to a safe upper bound.
    """
    return chat.format_windows(
        read_table(spark, data_dir, "conversations"), budget, history, tokens
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses whose names or notices it contains."""
    return licenses.label_documents(
        licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    window: int = 2048,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack all documents into sequences that each match the corpus's source mix, and return the document chunks.

    ``ids_crc32`` is the checksum of a chunk's token IDs. ``vocabulary`` is the path to a ``.json`` tokenizer file.
    """
    packed = _pack_corpus(spark, data_dir, vocabulary, window, end_id)
    return packed.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    window: int = 2048,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack all documents as in ``packed_pieces`` and return each sequence's token IDs, padded with ``end_id``."""
    return packing.assemble_sequences(
        _pack_corpus(spark, data_dir, vocabulary, window, end_id), end_id, window
    )


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's structural errors and report the minimum-cost edits that repair it."""
    plan = conversation_repair.plan_repairs(
        read_table(spark, data_dir, "conversations")
    )
    return conversation_repair.build_repair_report(plan)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every conversation so that user and assistant roles alternate, and return the turns."""
    plan = conversation_repair.plan_repairs(
        read_table(spark, data_dir, "conversations")
    )
    return conversation_repair.apply_repairs(plan)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by language, what each of the five quality filters removes under every filter ordering."""
    text_stats = filter_audit.compute_text_stats(
        read_table(spark, data_dir, "documents")
    )
    return filter_audit.audit_filters(text_stats, read_table(spark, data_dir, "labels"))


def fit_default_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the default toxicity model on the labelled documents in the training split."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {HELD_OUT}")
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def plan_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Plan the default mix, cycling through the weights 1, 2, 3 over the sources sorted by name (nulls last)."""
    units = mixing.measure_documents(docs)
    sources = units.select("source").distinct()
    numbered = with_running_aggregates(
        sources,
        by=[],
        order=["source IS NULL", "source"],
        number=RunningAggregate("sum", "1"),
    )
    targets = mixing.compute_source_targets(
        units, numbered.selectExpr("source", "number % 3 + 1 AS weight")
    )
    return mixing.balanced_sample(units, targets, seed)


def _pack_corpus(
    spark: SparkSession, data_dir: str, vocabulary: str | None, window: int, end_id: int
) -> DataFrame:
    encoder = token_ids.build_id_encoder(_resolve_tokenizer(vocabulary, ".json"))
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), encoder, end_id, window
    )


def _resolve_tokenizer(path: str | None, suffix: str) -> token_counts.Tokenizer:
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not path and not tokenizer_dir:
        raise ValueError(
            f"pass a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}{suffix}"
        )
    return token_counts.load_tokenizer(
        path or os.path.join(tokenizer_dir, DEFAULT_VOCABULARY + suffix)
    )

import os
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import Prose, create_documents_df, tokenize
from tillmere.llm.kit.arrays import radix_argsort
from tillmere.llm.kit.blocks import Blocks
from tillmere.llm.kit.frames import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    ROW_GROUP_BYTES,
    store,
    use_small_batches,
)
from tillmere.llm.kit.learning import sample_training_texts
from tillmere.llm.kit.packets import Route, pack, unpack
from tillmere.llm.kit.texts import hash_words
from tillmere.llm.loser_tree import front_encode, merge_runs
from tillmere.llm.ngram_trie import NOT_FOUND, EliasFano, Trie, encode_trie
from tillmere.session import scoped_settings

no_deadline = settings(deadline=None, database=None)
naturals = st.one_of(st.integers(0, 5), st.integers(0, 2**62))


@no_deadline
@given(st.lists(st.tuples(naturals, naturals, naturals)))
def test_radix_argsort_is_stable(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert radix_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@no_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.binary()))
def test_pack_unpack_round_trip(numbers, strings):
    columns = {
        "any": np.array(numbers, np.int64),
        "rising": np.sort(np.array(numbers, np.int64)),
    }
    columns["strings"] = np.array(strings, object)
    assert {name: list(values) for name, values in unpack(pack(columns)).items()} == {
        name: list(values) for name, values in columns.items()
    }


@no_deadline
@given(st.lists(st.one_of(st.none(), st.text("aAbé \n\x00", max_size=30))))
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in tokenize(text)]
    assert counts.tolist() == [len(tokenize(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@no_deadline
@given(st.lists(naturals, min_size=1), st.lists(naturals))
def test_elias_fano_decodes_values_and_finds_successors(values, targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode("s", values), "s")
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 << 10, 100_000))
    assert (
        sum(part.nbytes for part in EliasFano.encode("s", values).values())
        * 8
        / len(values)
        < 12.1
    )


trigrams = st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 7, 2**35])] * 3))


@no_deadline
@given(trigrams, trigrams)
def test_trie_finds_exactly_the_stored_prefixes(stored_ngrams, extra_ngrams):
    stored_ngrams = sorted(set(stored_ngrams))
    trie = Trie(
        encode_trie(
            list(np.array(stored_ngrams, np.int64).reshape(-1, 3).T),
            place=np.arange(len(stored_ngrams)) + 1,
        )
    )
    query_ngrams = stored_ngrams + extra_ngrams
    path = trie.find(list(np.array(query_ngrams, np.int64).reshape(-1, 3).T))
    for level, nodes in enumerate(path):
        node_by_prefix = {
            prefix: node
            for node, prefix in enumerate(
                sorted({ngram[: level + 1] for ngram in stored_ngrams})
            )
        }
        assert nodes.tolist() == [
            node_by_prefix.get(ngram[: level + 1], NOT_FOUND) for ngram in query_ngrams
        ]
    assert trie.values("place", path[-1]).tolist() == (path[-1] + 1).tolist()


@no_deadline
@given(
    st.lists(
        st.lists(st.text("ab\x00", min_size=5, max_size=5).map(str.encode), min_size=1)
    )
)
def test_loser_tree_merges_and_reports_common_prefixes(runs):
    strings = [string for run in runs for string in sorted(run)]
    run_offsets = np.cumsum([0, *map(len, runs)])
    prefix_lengths, suffixes = front_encode(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 5), run_offsets[:-1]
    )
    order, lcp_lengths, merged = merge_runs(
        prefix_lengths.tolist(), suffixes.tolist(), run_offsets.tolist()
    )
    assert merged == sorted(strings) == [strings[i] for i in order]
    assert sorted(order) == list(range(len(strings)))
    assert lcp_lengths == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_sample_respects_limits_regardless_of_duplicates_and_partitioning(spark):
    text_gen = Prose(0)
    rows = (
        [(doc_id, text_gen.line(20)) for doc_id in range(200)]
        + [(7, "a copy")] * 300
        + [(8, "y" * 9_000), (9, None)]
    )
    samples = [
        sample_training_texts(
            create_documents_df(spark, rows, n_partitions), 50, 5_000
        )["text"].to_pylist()
        for n_partitions in (1, 4)
    ]
    assert samples[0] == samples[1]
    assert len(set(samples[0])) == len(samples[0]) > 10
    assert sum(len(text.encode()) for text in samples[0]) <= 5_000
    assert len(sample_training_texts(create_documents_df(spark, rows), 50, 10**6)) == 50


@no_deadline
@given(st.integers(1, 10**8))
def test_route_limits_fan_out_and_balances_relay_load(n_destinations):
    route = Route.to(n_destinations)
    assert (
        route.fan_out <= 256
        and n_destinations <= route.stride * route.fan_out < 1.15 * n_destinations
    )


def test_requests_to_few_shards_are_spread_across_replicas(spark):
    blocks = Blocks.of(
        create_documents_df(spark, [(doc_id, "x" * 936) for doc_id in range(60)]),
        block_bytes=1_000,
    ).sharded(2)
    responses = blocks.ask(
        lambda block: {"to": np.arange(2), "id": block.ranks.repeat(2)},
        lambda shard, requests: {
            "echo": 10 * requests["id"] + shard,
            "load": np.full_like(requests["id"], len(requests["id"])),
        },
    )
    actual = blocks.to_docs(
        lambda _, response: {
            "echo": [response["echo"]],
            "load": [response["load"].max()],
        },
        "echo array<long>, load long",
        responses,
    ).collect()
    assert sorted((row.doc_id, *row.echo) for row in actual) == [
        (n, 10 * n, 10 * n + 1) for n in range(60)
    ]
    assert max(row.load for row in actual) < 10


@pytest.mark.parametrize("chosen", [None, 4 << 20])
def test_arrow_batch_size_uses_small_default_or_session_override(spark, chosen):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with scoped_settings(spark, {ARROW_BATCH_SETTING: str(chosen or 1)}):
        if chosen is None:
            spark.conf.unset(ARROW_BATCH_SETTING)
        use_small_batches(spark)
        texts = spark.range(200, numPartitions=1).selectExpr(
            "repeat('word ', 10000) || id AS text"
        )
        max_batch_bytes = max(
            row.size
            for row in texts.mapInArrow(measure_batch_sizes, "size long").collect()
        )
    assert max_batch_bytes == pytest.approx(chosen or ARROW_BATCH_BYTES, rel=0.1)


def test_store_writes_large_rows_in_small_row_groups(spark):
    random_text_expr = "array_join(transform(sequence(1, 8192), place -> sha2(id || ' ' || place, 256)), '') AS text"
    (file_uri,) = store(
        spark.range(48, numPartitions=1).selectExpr(random_text_expr)
    ).inputFiles()
    metadata = pq.read_metadata(urlsplit(file_uri).path)
    assert metadata.num_rows == 48
    assert all(
        metadata.row_group(n).total_byte_size < 1.25 * ROW_GROUP_BYTES
        for n in range(metadata.num_row_groups)
    )

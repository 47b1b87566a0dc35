"""Compare the generic operators with brute-force results on random rows with a hot key, null keys and tied times."""

import itertools
import random

import pytest

from tests.compare import rows
from tillhouse.functions.clock import HOUR
from tillhouse.operators import joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import get_current_rows, earliest, latest
from tillhouse.operators.dictionary import with_matches
from tillhouse.operators.holds import find_hold_starts
from tillhouse.operators.joins import Reach
from tillhouse.operators.keywords import (
    register_keyword_function,
    with_keywords,
    with_smart_keywords,
)
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_quantile_chunks,
    with_time_chunks,
)

EVENT_SCHEMA = "key string, ts_ms bigint, msg_id bigint"
JOIN_INTERVALS = [Reach(3, 5), Reach(0, 0), Reach(HOUR, 1)]


def generate_events(seed, count=150):
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", "a", "b", None]
    return [
        (rng.choice(keys), rng.randrange(1, 5) * HOUR + rng.randrange(-12, 12), n)
        for n in range(count)
    ]


def find_expected_matches(row, right_rows, interval):
    key, ts, _ = row
    before = float("inf") if interval.before is None else interval.before
    return sorted(
        (t, n)
        for k, t, n in right_rows
        if key is not None and k == key and -before <= t - ts <= interval.after
    )


def words(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "word string")


def test_latest_and_earliest_break_ties_by_message_id(spark):
    events_df = spark.createDataFrame(
        [("a", 2, 1), ("a", 2, 2), ("a", 1, 3), ("a", 1, 4), (None, 5, 5)], EVENT_SCHEMA
    )
    assert rows(latest(events_df, ["key"])) == [("a", 2, 2), (None, 5, 5)]
    assert rows(earliest(events_df, ["key"])) == [("a", 1, 3), (None, 5, 5)]


def test_out_of_order_update_does_not_restore_deleted_row(spark):
    changes_df = spark.createDataFrame(
        [("a", 2, 1, "d"), ("a", 1, 2, "u"), ("b", 1, 3, "u"), (None, 1, 4, "c")],
        f"{EVENT_SCHEMA}, op string",
    )
    assert rows(get_current_rows(changes_df, "key"), "key") == [("b",)]


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(
    "cut",
    [
        lambda df: with_time_chunks(df, "msg_id", 7),
        lambda df: with_quantile_chunks(df, "msg_id"),
    ],
)
def test_running_aggregates_accumulate_across_chunks(spark, cut, inclusive):
    events = generate_events(1)
    events_df = spark.createDataFrame(events, EVENT_SCHEMA).selectExpr(
        "key", "msg_id", "ts_ms AS most", "1L AS n", "array(ts_ms) AS seen"
    )
    result_df = with_running_aggregates(
        cut(events_df),
        ["key"],
        ["msg_id"],
        {
            "most": RunningAggregate.MAX,
            "n": RunningAggregate.SUM,
            "seen": RunningAggregate.CONCAT,
        },
        inclusive,
    )
    expected = []
    for key, _, msg_id in events:
        seen = [t for k, t, n in events if k == key and n < msg_id + inclusive]
        expected.append((key, msg_id, max(seen, default=None), len(seen) or None, seen))
    assert rows(result_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("reach", JOIN_INTERVALS)
def test_interval_join_finds_each_pair_once(spark, reach):
    left = generate_events(2)
    right = generate_events(3)
    joined_df = joins.interval_join(
        spark.createDataFrame(left, EVENT_SCHEMA),
        spark.createDataFrame(right, EVENT_SCHEMA),
        ["key"],
        reach,
        "p",
    )
    expected = [
        (row[2], n) for row in left for _, n in find_expected_matches(row, right, reach)
    ]
    assert rows(joined_df, "msg_id", "p.msg_id") == sorted(expected, key=repr)


@pytest.mark.parametrize("reach", [*JOIN_INTERVALS, joins.AS_OF])
def test_join_latest(spark, reach):
    left = generate_events(4)
    right = generate_events(5, count=60)
    dfs = spark.createDataFrame(left, EVENT_SCHEMA), spark.createDataFrame(
        right, EVENT_SCHEMA
    )
    expected = [
        (row[2], max(find_expected_matches(row, right, reach), default=(None, None))[1])
        for row in left
    ]
    assert rows(
        joins.join_latest(*dfs, ["key"], reach, "p", "left"), "msg_id", "p.msg_id"
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("reach", JOIN_INTERVALS)
def test_join_earliest(spark, reach):
    left = generate_events(6)
    right = generate_events(7)
    dfs = spark.createDataFrame(left, EVENT_SCHEMA), spark.createDataFrame(
        right, EVENT_SCHEMA
    )
    expected = [
        (row[2], matches[0][1])
        for row in left
        if (matches := find_expected_matches(row, right, reach))
    ]
    assert rows(
        joins.join_earliest(*dfs, ["key"], reach, "p"), "msg_id", "p.msg_id"
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("reach", JOIN_INTERVALS)
def test_join_distinct_values_in_range(spark, reach):
    left = generate_events(8)
    right = [(key, ts, n % 4) for key, ts, n in generate_events(9)]
    values_df = spark.createDataFrame(right, EVENT_SCHEMA).withColumnRenamed(
        "msg_id", "value"
    )
    result_df = joins.join_distinct_values_in_range(
        spark.createDataFrame(left, EVENT_SCHEMA), values_df, ["key"], reach
    )
    expected = {
        (row[2], value)
        for row in left
        for _, value in find_expected_matches(row, right, reach)
    }
    assert rows(result_df, "msg_id", "value") == sorted(expected, key=repr)


@pytest.mark.parametrize("limit", [1, 2])
def test_broadcast_join_if_small_keeps_all_matches_above_limit(spark, limit):
    joined_df = joins.broadcast_join_if_small(
        words(spark, "a", "b", "b", "c"), words(spark, "a", "b"), ["word"], limit
    )
    assert rows(joined_df) == [("a",), ("b",), ("b",)]


def test_lookup_join_allows_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    facts_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    joined_df = joins.lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_find_hold_starts_handles_long_event_chains(spark):
    rng, hold_duration = random.Random(10), 5
    times_by_key = {
        "never pauses": list(
            itertools.accumulate(rng.randrange(1, hold_duration) for _ in range(200))
        ),
        "pauses": list(
            itertools.accumulate(
                rng.randrange(1, 2 * hold_duration) for _ in range(200)
            )
        ),
        "once": [7],
    }
    expected = []
    for key, times in times_by_key.items():
        hold_start = None
        for ts in times:
            if hold_start is None or ts - hold_start >= hold_duration:
                expected.append((key, hold_start := ts))
    events_df = spark.createDataFrame(
        [(key, ts) for key, times in times_by_key.items() for ts in times],
        "key string, at bigint",
    )
    assert rows(find_hold_starts(events_df, "key", hold_duration)) == sorted(
        expected, key=repr
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [f"c{n}" for n in range(150)]
    star = [f"s{n}" for n in range(300)]
    edges = [
        *itertools.pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["alone"],
        sorted(chain),
        sorted(star),
        ["x", "y"],
    ]


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_matches_include_nested_and_overlapping_words(spark, broadcast_limit):
    dictionary = ["ab", "aba", "b", "🙂a", "汉 字"]
    texts = ["ababa", "ababa", "🙂🙂ab汉 字", "x" * 12_000 + "aba", "AB", "", None]
    texts_df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    actual = (
        with_matches(texts_df, "text", words(spark, *dictionary), broadcast_limit)
        .orderBy("n")
        .collect()
    )
    assert [sorted(map(tuple, row.matches)) for row in actual] == [
        sorted(
            (start + 1, word)
            for word in dictionary
            for start in range(len(text or ""))
            if text.startswith(word, start)
        )
        for text in texts
    ]


def test_empty_dictionary_matches_nothing(spark):
    assert (
        with_matches(words(spark, "text"), "word", words(spark)).first().matches == []
    )


EXPECTED_TOKENS = {
    "手机壳iPhone15 手机机壳": ["手机壳", "iphone15", "手机", "机壳"],
    "新手机，ＡBé1": ["新", "手机", "b", "1"],
    "🙂 - ": [],
}


@pytest.mark.parametrize("inline_limit", [100, 0])
def test_keywords_use_forward_maximum_matching(spark, inline_limit):
    segmented_df = with_keywords(
        words(spark, *EXPECTED_TOKENS).toDF("phrase"),
        "phrase",
        words(spark, "手机", "手机壳", "机壳", "iP", ""),
        inline_limit,
    )
    assert dict(segmented_df.collect()) == EXPECTED_TOKENS


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
@pytest.mark.parametrize(
    ("smart", "ambiguous"), [(False, ["研究生", "命"]), (True, ["研究", "生命"])]
)
def test_keyword_sql_function_supports_any_lexicon_size(
    spark, smart, ambiguous, broadcast_limit
):
    session = spark.newSession()
    generated_words_df = session.range(100_000).selectExpr(
        "'龍' || translate(id, '0123456789', '甲乙丙丁戊己庚辛壬癸') AS word"
    )
    lexicon_df = words(
        session, "手机", "手机壳", "机壳", "研究", "研究生", "生命"
    ).union(generated_words_df)
    register_keyword_function(words(session, "新手"))
    register_keyword_function(lexicon_df, smart=smart, broadcast_limit=broadcast_limit)
    assert rows(session.sql("SELECT * FROM cut_keywords('5G手机套')")) == [
        (1, "5g"),
        (2, "手机"),
        (3, "套"),
    ]

    tokens_by_phrase = EXPECTED_TOKENS | {
        "研究生命": ambiguous,
        "龍癸癸癸癸癸癸": ["龍癸癸癸癸癸", "癸"],
        "no word": ["no", "word"],
        None: [],
    }
    if smart:
        tokens_by_phrase["新手机，ＡBé1"] = ["新", "手机", "ab", "1"]
    phrases_df = words(session, *tokens_by_phrase, "no word")
    result_df = session.sql(
        "SELECT p.word, seq, keyword FROM {p} p, LATERAL cut_keywords(p.word)",
        p=phrases_df,
    )
    expected = [
        (phrase, *indexed_token)
        for phrase in [*tokens_by_phrase, "no word"]
        for indexed_token in enumerate(tokens_by_phrase[phrase], 1)
    ]
    assert rows(result_df) == sorted(expected, key=repr)


def test_word_set_is_broadcast_once_per_version(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(len(value)) or original_broadcast(value),
    )
    for dictionary in (["one", "set"], ["set", "one"], ["one", "set", "more"]):
        with_matches(words(spark, "text"), "word", words(spark, *dictionary))
    assert broadcast_sizes == [2, 3]


def test_chunk_count_scales_with_row_count(spark):
    chunk_sizes = (
        with_quantile_chunks(spark.range(20_000), "id", rows_per_chunk=100)
        .groupBy("_chunk")
        .count()
        .collect()
    )
    assert max(size for _, size in chunk_sizes) <= 150


def test_smart_keywords_accept_custom_units(spark):
    segmented_df = with_smart_keywords(
        words(spark, "3坛酒").toDF("phrase"),
        "phrase",
        words(spark),
        units=words(spark, "坛"),
    )
    assert segmented_df.first().keywords == ["3坛", "酒"]


def test_smart_keywords_resolve_ambiguity_and_keep_quantities(spark):
    expected = {
        "研究生命": ["研究", "生命"],
        "和服务": ["和", "服务"],
        "1.5升水壶 2个装": ["1.5升", "水壶", "2个", "装"],
        "三十六包 500ML": ["三十六包", "500ml"],
        "K11-台灯": ["k11", "台灯"],
        "5台灯": ["5", "台灯"],
        "？！": [],
    }
    dictionary_df = words(
        spark, "研究", "研究生", "生命", "和服", "服务", "水壶", "台灯"
    )
    assert (
        dict(
            with_smart_keywords(
                words(spark, *expected).toDF("phrase"), "phrase", dictionary_df
            ).collect()
        )
        == expected
    )

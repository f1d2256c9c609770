"""Test generic operators against brute force, using small blocks to exercise block boundaries."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyard.operators import components, joins, line_order, longest_paths
from tallyard.operators.distributions import LogAxis, log_density, log_histogram
from tallyard.operators.intervals import covered_length, peak_loads, with_periods
from tallyard.operators.quantiles import median, percentile, with_ranks
from tallyard.operators.ranking import rank_by_count
from tallyard.session import default_settings
from tests.builders import make_df, get_physical_plan


def collect_row_counts(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id") % 50)
        return spark.range(0, 600, numPartitions=12).select(key.alias("key"))

    @pytest.fixture
    def table(self, spark):
        return make_df(
            spark,
            [(key, f"v{key}") for key in [None, *range(40)]],
            "key long, v string",
        )

    @pytest.fixture
    def too_large(self, spark, monkeypatch):
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
        with default_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "100"}):
            yield

    @pytest.mark.parametrize("how", joins.JOIN_TYPES)
    def test_salted_join_matches_plain_join(self, rows, table, too_large, how):
        salted_df = joins.lookup(rows, table, ["key"], how)
        assert collect_row_counts(salted_df) == collect_row_counts(
            rows.join(table, "key", how)
        )
        assert re.search(
            r"SortMergeJoin \[key#\w+, _salt", get_physical_plan(salted_df)
        )

    @pytest.mark.parametrize("in_one_partition", [False, True])
    def test_spreads_hot_key_across_partitions(
        self, spark, rows, table, too_large, in_one_partition
    ):
        if in_one_partition:
            rows = spark.range(600, numPartitions=1).selectExpr("id", "0L AS key")
        with default_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            joined_df = joins.lookup(rows, table, ["key"]).select(
                "key", F.spark_partition_id()
            )
            hot_key_counts = [
                count
                for (key, _), count in collect_row_counts(joined_df).items()
                if key == 0
            ]
        assert max(hot_key_counts) < sum(hot_key_counts) / 2

    @pytest.mark.parametrize("words", [1, 2**21])
    @pytest.mark.parametrize("how", joins.JOIN_TYPES)
    def test_bloom_filter_join_matches_plain_join(
        self, rows, table, too_large, monkeypatch, words, how
    ):
        monkeypatch.setattr(joins, "FILTER_WORDS", words)
        joined_df = joins.lookup(rows, table, ["key"], how, few_match=True)
        assert collect_row_counts(joined_df) == collect_row_counts(
            rows.join(table, "key", how)
        )

    def test_bloom_filter_has_few_false_positives(self, spark, monkeypatch):
        monkeypatch.setattr(joins, "FILTER_WORDS", 256)
        df = spark.range(100_000)
        lookup_df = spark.range(1_000)
        candidates_df = joins.bloom_semi_join(df, lookup_df, ["id"])
        assert collect_row_counts(
            candidates_df.union(joins.bloom_anti_join(df, lookup_df, ["id"]))
        ) == collect_row_counts(df)
        assert candidates_df.filter("id < 1000").count() == 1_000
        assert candidates_df.count() < 3_000

    def test_broadcasts_small_table_without_shuffle(self, rows, table):
        joined_df = joins.lookup(rows, table, ["key"])
        assert collect_row_counts(joined_df) == collect_row_counts(
            rows.join(table, "key")
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)

    def test_rejects_full_outer_join(self, rows, table):
        with pytest.raises(ValueError, match="full"):
            joins.lookup(rows, table, ["key"], "full")


def test_ranks_break_ties_by_name(spark, rng):
    sizes = [(f"c{index}", rng.randint(1, 5)) for index in range(40)]
    ranked_df = rank_by_count(
        make_df(spark, sizes, "name string, size long"), "size", "name"
    )
    sorted_sizes = sorted(sizes, key=lambda pair: (-pair[1], pair[0]))
    assert collect_row_counts(ranked_df) == Counter(
        (*pair, rank) for rank, pair in enumerate(sorted_sizes, start=1)
    )


@pytest.mark.parametrize("block_width", [None, 7])
def test_quantiles_are_exact(spark, rng, monkeypatch, block_width):
    monkeypatch.setattr("tallyard.operators.quantiles.VALUES_PER_TASK", 10)
    groups = {
        size: [rng.randint(-30, 30) for _ in range(size)]
        for size in (1, 2, 19, 20, 21, 400)
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, pairs, "k long, v long")
    ranked_df = with_ranks(df.groupBy("k", "v").count(), ["k"], "v", block_width)
    assert collect_row_counts(
        ranked_df.groupBy("k").agg(median("v"), percentile("v", 95))
    ) == Counter(
        (size, statistics.median(values), sorted(values)[-(-95 * size // 100) - 1])
        for size, values in groups.items()
    )


class TestIntervals:
    @pytest.fixture
    def groups(self, rng):
        def make_interval():
            start = rng.randint(-50, 400)
            return start, start + rng.choice([0, 1, 2, 3, 5, 35]), rng.randint(0, 4)

        return {size: [make_interval() for _ in range(size)] for size in (4, 30, 200)}

    @pytest.fixture
    def intervals(self, spark, groups):
        rows = [(key, *interval) for key, group in groups.items() for interval in group]
        return make_df(spark, rows, "k long, start long, end long, weight long")

    def test_covered_length(self, groups, intervals):
        assert collect_row_counts(covered_length(intervals, ["k"], 10)) == Counter(
            (
                key,
                len({point for start, end, _ in group for point in range(start, end)}),
            )
            for key, group in groups.items()
        )

    def test_peak_loads(self, groups, intervals):
        expected = Counter()
        for key, group in groups.items():
            loads = {
                point: sum(
                    weight for start, end, weight in group if start <= point < end
                )
                for point in range(-50, 450)
            }
            first_peak = max(loads, key=loads.get)
            expected[key, loads[first_peak], first_peak] += 1
        assert (
            collect_row_counts(
                peak_loads(intervals, ["k"], {"peak": F.col("weight")}, 10)
            )
            == expected
        )

    @pytest.mark.parametrize("max_gap", [0, 4])
    def test_sessionizes_intervals_into_periods(self, groups, intervals, max_gap):
        expected = Counter()
        for key, group in groups.items():
            max_end = period_start = None
            for start, end in {start: end for start, end, _ in sorted(group)}.items():
                is_new_period = max_end is None or start - max_end > max_gap
                gap = start - max_end if is_new_period and max_end is not None else None
                period_start = start if is_new_period else period_start
                max_end = end if is_new_period else max(max_end, end)
                expected[key, start, period_start, gap] += 1
        longest_df = intervals.groupBy("k", "start").agg(F.max("end").alias("end"))
        periods_df = with_periods(longest_df, ["k"], 10, max_gap)
        assert (
            collect_row_counts(
                periods_df.select("k", "start", "period_start", "gap_before")
            )
            == expected
        )


@pytest.mark.parametrize("block_lines, copies", [(1_000, 2), (8, 2), (8, 200)])
class TestLineOrder:
    @pytest.fixture
    def files(self, rng):
        def make_lines(marked_fraction):
            line_numbers = sorted(rng.sample(range(300), 120))
            return [
                (line_no, rng.random() < marked_fraction) for line_no in line_numbers
            ]

        return {
            "dense": make_lines(0.6),
            "sparse": make_lines(0.05),
            "none": make_lines(0),
        }

    @pytest.fixture
    def rows(self, spark, rng, files, monkeypatch, block_lines, copies):
        monkeypatch.setattr(line_order, "BLOCK_LINES", block_lines)
        rows = [(path, *line) for path, lines in files.items() for line in lines]
        rows += rng.sample(rows, 60) + rows[5:6] * copies
        rng.shuffle(rows)
        return make_df(spark, rows, "file_path string, line_no long, marked boolean")

    def test_previous_marked_line(self, files, rows):
        result_df = line_order.LineOrder(rows).with_previous(
            rows, ["line_no"], among=F.col("marked")
        )
        assert collect_row_counts(result_df) == Counter(
            (
                path,
                line_no,
                is_marked,
                max((n for n, m in lines if m and n < line_no), default=None),
            )
            for path, lines in files.items()
            for line_no, is_marked in lines
        )

    def test_sections(self, files, rows):
        expected = defaultdict(list)
        for path, lines in files.items():
            for line_no, _ in lines:
                expected[path, sum(m for n, m in lines if n <= line_no)].append(line_no)
        line_numbers_agg = F.sort_array(F.collect_set("line_no")).cast("string")
        sections_df = line_order.LineOrder(rows).sections(
            rows, F.col("marked"), line_numbers_agg
        )
        assert collect_row_counts(sections_df) == Counter(
            (path, str(line_numbers)) for (path, _), line_numbers in expected.items()
        )


class TestDistributions:
    def histogram(self, spark, values, bins=None):
        df = make_df(spark, [("k", value) for value in values], "k string, v double")
        histogram_df = log_histogram(df, "v", ["k"], LogAxis.of(df, "v"), bins)
        return [row["count"] for row in histogram_df.orderBy("bin").collect()]

    def test_bins_are_left_closed_and_last_bin_includes_max(self, spark):
        assert self.histogram(spark, [2, 6, 18, 54, 162]) == [1, 1, 1, 2]
        assert self.histogram(spark, [1, 1000], bins=3) == [1, 0, 1]

    def test_equal_values_share_one_bin(self, spark):
        assert self.histogram(spark, [5, 5, 5, 5]) == [4]

    def test_density_matches_gaussian_kde(self, spark):
        values = [1, 10, 10, 50, 1000]
        data = [("varied", value) for value in values] + [
            ("flat", 7),
            ("flat", 7),
            ("single", 3),
        ]
        data = make_df(spark, data, "k string, v double")
        curve = (
            log_density(data, "v", ["k"], LogAxis.of(data, "v"), 4)
            .orderBy("point")
            .collect()
        )
        log_values = [math.log10(value) for value in values]
        bandwidth = statistics.stdev(log_values) * len(values) ** -0.2
        assert [(row.k, row.x) for row in curve] == [
            ("varied", 10.0**power) for power in range(4)
        ]
        assert [row.density for row in curve] == pytest.approx(
            [
                statistics.mean(
                    statistics.NormalDist(mu, bandwidth).pdf(x) for mu in log_values
                )
                for x in range(4)
            ]
        )


@pytest.mark.parametrize("edges_per_slice", [10_000, 60])
def test_connected_components_of_chains_stars_and_loops(
    spark, rng, monkeypatch, edges_per_slice
):
    monkeypatch.setattr(components, "EDGES_PER_SLICE", edges_per_slice)
    ordered_nodes = [f"o{index:04d}" for index in range(200)]
    shuffled_nodes = rng.sample([f"s{index}" for index in range(500)], 500)
    spokes = [f"spoke{index}" for index in range(250)]
    edges = [
        *zip(ordered_nodes, ordered_nodes[1:]),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
    ]
    edges += [("hub", spoke) for spoke in spokes] + [
        ("a", "b"),
        ("b", "a"),
        ("loop", "loop"),
    ]
    edges_df = make_df(spark, edges, "node string, neighbour string")
    nodes_by_component = defaultdict(list)
    for row in components.connected_components(edges_df).collect():
        nodes_by_component[row.component].append(row.node)
    expected = [ordered_nodes, shuffled_nodes, ["hub", *spokes], ["a", "b"], ["loop"]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_connected_components_handle_sparse_ids_and_empty_graph(spark):
    edges = [(-(2**63), 7), (7, 2**63 - 1), (2**53, 2**53 + 1)]
    edges_df = make_df(spark, edges, "node long, neighbour long")
    components_df = (
        components.connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_set("node"))
    )
    actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert actual == [[-(2**63), 7, 2**63 - 1], [2**53, 2**53 + 1]]
    assert components.connected_components(edges_df.limit(0)).collect() == []


@pytest.mark.parametrize("block_links", [10_000, 100])
def test_longest_paths(spark, rng, monkeypatch, block_links):
    monkeypatch.setattr(longest_paths, "BLOCK_LINKS", block_links)
    graphs = {
        "sparse": {node * 10**7: [(node - 1) * 10**7] for node in range(1, 90)},
        "hubs": {
            0: [None],
            **{node: [0] for node in range(1, 150)},
            150: list(range(150)),
        },
        "chain": {node: [node - 1 if node else None] for node in range(330)},
        "tangle": {
            node: [rng.randrange(320) for _ in range(rng.randrange(4))] or [None]
            for node in sorted(rng.sample(range(300), 200))
        },
    }
    edges, expected = [], Counter()
    for graph, parents_by_node in graphs.items():
        depths, lengths = {}, {}
        for node, parents in parents_by_node.items():
            weight = rng.randint(0, 9)
            edges += [(graph, node, weight, parent) for parent in parents]
            depths[node] = 1 + max(depths.get(parent, 0) for parent in parents)
            lengths[node] = weight + max(lengths.get(parent, 0) for parent in parents)
            expected[graph, node, weight, depths[node], lengths[node]] += 1
    edges = make_df(spark, edges, "graph string, node long, weight long, parent long")
    assert collect_row_counts(longest_paths.longest_paths(edges)) == expected

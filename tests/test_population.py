"""Shared segments, linkage pruning and sample components against plain computations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hapflow.operators import segments
from hapflow.operators.ancestry import cohort_ancestry, paint_haplotypes
from hapflow.operators.segments import OpenRuns
from hapflow.plans import annotations as A
from hapflow.plans import population as P
from hapflow.plans import streams as S
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (P.diversity_windows_job, P.DIVERSITY_WINDOWS_SQL), (P.missing_call_report_job, P.MISSING_CALL_REPORT_SQL),
    (A.annotations_as_of_release_job, A.ANNOTATIONS_AS_OF_RELEASE_SQL),
    (P.population_fst_errors_job, P.POPULATION_FST_ERRORS_SQL),
    (S.stream_annotations_per_day_job, S.STREAM_ANNOTATIONS_PER_DAY_SQL),
    (P.variant_spread_by_year_job, P.VARIANT_SPREAD_BY_YEAR_SQL)],
    ids=["windows", "missing", "as_of", "fst", "days", "years"])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def made_up_lines(spark, n_samples=9, n_markers=260, seed=3):
    """Made-up VCF lines of two files with other sample orders, repeats, gaps and several markers a position."""
    rng = random.Random(seed)
    names = [f"s{i}" for i in range(n_samples)]
    founders = [[rng.choice("0001") for _ in range(n_markers)] for _ in range(4)]
    lines = []
    for file, order in (("a.vcf", names), ("b.vcf", names[::-1][:-1])):
        rows = ["#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t" + "\t".join(order)]
        for m in range(n_markers):
            if (file == "a.vcf") == (m % 3 > 0) or m % 20 == 0:
                cells = {s: "/".join(founders[(i * 7 + m // 90 + phase) % 4][m] if rng.random() > 0.04 else "."
                                     for phase in (0, 1)) for i, s in enumerate(names)}
                alt = "C" if m % 11 else "G"
                rows.append(f"Pf_0{1 + m // 200}_v\t{100 * (m - m % 7 // 6)}\t.\tA\t{alt}\t.\t.\tAF=0.1\tGT:DP\t"
                            + "\t".join(f"{cells[s]}:7" for s in order))
        rows += rows[5:9]
        lines += [(file, i, row) for i, row in enumerate(rows)]
    rng.shuffle(lines)
    return spark.createDataFrame([(i, *line) for i, line in enumerate(lines)],
                                 "line_id long, file_name string, line_no long, value string").repartition(4)


def matrices(markers):
    """Rows of a marker table with their codes as (sample, phase) arrays."""
    return [(r, np.frombuffer(r.codes, dtype=np.uint8).reshape(-1, 2)) for r in markers.collect()]


@pytest.mark.parametrize("block,missing", [(1, 0.1), (7, 0.6), (128, 0.0), (128, 0.3)])
def test_runs_are_followed_by_blocks_of_positions(monkeypatch, block, missing):
    rng = np.random.default_rng(block)
    pos = np.sort(rng.integers(0, 900, 400))
    differs = rng.random((400, 10)) < 0.03
    codes = np.where(rng.random((400, 10)) < missing, 0, 1 + differs).astype(np.uint8)
    codes[50:90, 4] = 0  # never called there
    followed, add = [], OpenRuns.add
    monkeypatch.setattr(segments, "BLOCK", block)
    monkeypatch.setattr(OpenRuns, "add", lambda runs, at, *arrays: followed.append(len(at)) or add(runs, at, *arrays))
    for first, second in ((0, 0), (0, 6)):
        left, right = codes[:, first:first + 6], codes[:, second:second + 6]
        runs = OpenRuns(first, second, (left.shape[1], right.shape[1]), 5, 20)
        for part in np.split(np.arange(400), [1, 2, 130, 131, 300]):
            runs.follow(pos[part], left[part], right[part])
        runs.finish()
        found = [tuple(r)[:2] + tuple(r)[3:] for r in runs.take("1").itertuples(index=False)]
        expected = set()
        for a in range(first, first + left.shape[1]):
            for b in range(max(second, a // 2 * 2 + 2), second + right.shape[1]):
                run = []
                for p in [*np.unique(pos), None]:
                    both = [(x, y) for x, y in codes[pos == p][:, [a, b]] if x and y]
                    if p is None or any(x != y for x, y in both):
                        if len(run) >= 5 and run[-1] - run[0] >= 20:
                            expected.add((a, b, run[0], run[-1], len(run)))
                        run = []
                    elif both:
                        run.append(p)
        assert len(found) == len(set(found)) > 5 and set(found) == expected
    assert max(followed) <= block and sum(followed) == 2 * len(set(pos))
    assert len(followed) <= 2 * (len(set(pos)) / block + 6)


def plain_viterbi(markers, scale):
    """Most likely sources of one haplotype from (pos, chances), marker by marker."""
    score, back = list(markers[0][1]), []
    for (before, _), (pos, chances) in zip(markers, markers[1:]):
        change = (1 - np.exp(-(pos - before) / scale)) / 2
        options = [[score[i] + (np.log(1 - change) if i == j else np.log(change) if change else -np.inf)
                    for i in (0, 1)] for j in (0, 1)]
        back.append([int(np.argmax(o)) for o in options])
        score = [max(options[j]) + chances[j] for j in (0, 1)]
    path = [int(np.argmax(score))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_painting_does_not_depend_on_blocks(spark, block):
    # Made-up haplotypes of two chromosomes with gaps and several markers at some positions.
    rng = random.Random(11)
    rows = [(h, f"c{m // 60}", 3_000 * (m - m % 9 // 8), m, *(float(np.log(rng.uniform(0.05, 0.95))) for _ in "ab"))
            for h in range(7) for m in range(110) if rng.random() < 0.8]
    expected = set()
    for key in {r[:2] for r in rows}:
        own = sorted((r for r in rows if r[:2] == key), key=lambda r: r[3])
        path = plain_viterbi([(r[2], r[4:]) for r in own], 50_000.0)
        cuts = [0, *(i for i in range(1, len(path)) if path[i] != path[i - 1]), len(path)]
        expected |= {(*key, own[a][2], own[b - 1][2], path[a], b - a) for a, b in zip(cuts, cuts[1:])}
    table = spark.createDataFrame(
        rows, "hap_id long, chrom string, pos long, snp_index long, chance_a double, chance_b double").repartition(5)
    got = paint_haplotypes(table, block_markers=block, batch_haplotypes=4).collect()
    assert len(expected) > 20
    assert {(r.hap_id, r.chrom, r.start_pos, r.end_pos, r.source, r.n_markers) for r in got} == expected


def test_ancestry_of_samples_outside_two_cohorts(spark):
    lines = made_up_lines(spark)
    cohorts = {0: "a", 1: "a", 2: "a", 3: "b", 4: "b", 5: "b", 6: "other"}
    samples = spark.createDataFrame([(i, f"s{i}") for i in range(9)], "sample_index long, sample_id string")
    members = spark.createDataFrame([(c, i, f"s{i}") for i, c in cohorts.items()],
                                    "cohort string, sample_index long, sample_id string")
    markers = {}
    for file, value in {(r.file_name, r.value) for r in lines.collect() if r.value[0] != "#"}:
        f = value.split("\t")
        codes = [c.split(":")[0].split("/") for c in f[9:]] + [[".", "."]] * (18 - len(f))
        markers.setdefault(f[0], []).append((int(f[1]), file, value, codes))
    expected = {}
    for chrom, rows in markers.items():
        for sample in (6, 7, 8):
            for phase in (0, 1):
                seen = []
                for pos, _, _, codes in sorted(rows):
                    known = [[x for i in side for x in codes[i] if x in "01"] for side in ((0, 1, 2), (3, 4, 5))]
                    code = codes[sample][phase]
                    if code in "01" and all(known):
                        seen.append((pos, [np.log((k.count(code) + 1) / (len(k) + 2)) for k in known]))
                path = plain_viterbi(seen, 50_000.0)
                expected[f"s{sample}", phase, chrom[4]] = [(pos, "ab"[p]) for (pos, _), p in zip(seen, path)]
    got = cohort_ancestry(lines, samples, members, "a", "b").collect()
    assert {(r.sample_id, r.phase, r.chrom) for r in got} == set(expected)
    for key, path in expected.items():
        runs = [r for r in got if (r.sample_id, r.phase, r.chrom) == key]
        assert sum(r.n_markers for r in runs) == len(path)
        assert all(any(r.start_pos <= pos <= r.end_pos and r.cohort == c for r in runs) for pos, c in path)

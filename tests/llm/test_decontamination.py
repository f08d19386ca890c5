"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from pyspark.sql import functions as F

from arbortally.llm.decontamination import flag_contamination, to_template, tokenize
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    make_numbered_documents,
    find_plan_nodes,
    generate_text,
)

QUESTION_TEMPLATE = "{0} walks {3} {5} to the lake, then {1} rows {4} {5} across it. How far does {2} go?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Tom", "Tom", 3, 2, "miles")
LONG_BENCHMARK_ITEM = generate_text(1, 60)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, LONG_BENCHMARK_ITEM),
    (3, "which straße runs uphill"),
    (4, "12 + 7"),
]
BENCHMARK += [(5, None), (6, ""), (None, generate_text(2, 10))]


def benchmark(spark, rows):
    return documents(spark, rows, "window", schema="item_id bigint, text string")


def test_template_masks_names_numbers_and_units(spark):
    text = F.lit("If Mary Ann buys 1,200.5 kg in New York, are two days ENOUGH? 你好")
    assert " ".join(spark.range(1).select(to_template(tokenize(text))).first()[0]) == (
        "IF <name> BUYS <number> <unit> IN <name> ARE <number> <unit> ENOUGH 你 好"
    )


def test_flags_only_contaminated_documents(spark, any_size):
    reparameterised = QUESTION_TEMPLATE.format(
        "Mary Ann", "Mary Ann", "Mary Ann", "4.5", "ten", "km"
    )
    words = LONG_BENCHMARK_ITEM.split()
    cases = [
        (
            f"{generate_text(3, 20_000)} {BENCHMARK_ITEM} {generate_text(4, 9)}",
            (True, [1], False),
        ),
        (f"Exercise {BENCHMARK_ITEM}", (True, [1], False)),
        (BENCHMARK_ITEM.upper().replace(" ", "!! | "), (True, [1], False)),
        (BENCHMARK_ITEM.title(), (True, [1], False)),
        (
            f"{generate_text(6, 50)} {LONG_BENCHMARK_ITEM.title()} {generate_text(7, 50)}",
            (True, [2], False),
        ),
        (generate_text(8, 300).title(), (False, [], False)),
        (reparameterised, (True, [1], True)),
        (reparameterised, (True, [1], True)),
        (
            f"{BENCHMARK_ITEM} {reparameterised} {LONG_BENCHMARK_ITEM}",
            (True, [1, 2], False),
        ),
        (" ".join(words[:10] + ["inserted"] + words[10:20]), (True, [2], False)),
        ("So WHICH STRASSE RUNS UPHILL?", (True, [3], False)),
        (generate_text(2, 10), (True, [], False)),
        (
            QUESTION_TEMPLATE.format("Ann", "Bob", "Cid", 3, 2, "miles"),
            (False, [], False),
        ),
        (" ".join(words[:9]), (False, [], False)),
        ("12 + 7 " + generate_text(5, 300), (False, [], False)),
        ("", (False, [], False)),
        (None, (False, [], False)),
    ]
    rows = [
        (n if text is not None else None, text) for n, (text, _) in enumerate(cases)
    ]
    docs = documents(spark, rows, "text_key", "contaminated", "best", "_salt")
    result_df = flag_contamination(docs, benchmark(spark, BENCHMARK))
    actual = collect_sorted_by_id(result_df)
    assert [(r.contaminated, r.item_ids, r.reparameterised) for r in actual] == [
        c[1] for c in cases
    ]
    assert (actual[0].coverage, actual[-1].coverage, actual[0].text_key) == (
        1,
        0,
        "mine",
    )
    assert not find_plan_nodes(result_df, "EvalPython|InPandas|InArrow")


def test_handles_empty_tables(spark):
    assert (
        flag_contamination(
            make_numbered_documents(spark, []), benchmark(spark, BENCHMARK)
        ).count()
        == 0
    )
    result_df = flag_contamination(
        make_numbered_documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
    )
    assert not result_df.first().contaminated

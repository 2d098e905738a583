"""Server load against SQL, graded answers and tool calls on small rows made up for the tests."""

from __future__ import annotations

import os

import pytest

from tessera.operators import ordered


def test_running_totals_over_groups_of_all_sizes(spark):
    groups = ["a"] * 700 + ["b"] * 3 + [None] * 40 + ["c"] + ["d"] * 300
    table = spark.createDataFrame([(g, i, i % 7) for i, g in enumerate(groups)], "g string, i int, x int").repartition(5)
    totals: dict = {}
    expected = {}
    for i, g in enumerate(groups):
        n, s = totals.get(g, (0, 0))
        totals[g] = expected[i] = (n + 1, s + i % 7)
    rows = ordered.running_totals(table, ["g"], ["i"], ["x"], partitions=6).collect()
    assert {r.i: (r.idx, r.x_cum) for r in rows} == expected
    rows = ordered.running_totals(table, [], ["i"], ["x"], partitions=6).collect()
    assert all(r.idx == r.i + 1 and r.x_cum == sum(j % 7 for j in range(r.i + 1)) for r in rows)


ARGS = '{"q":"a}","n":[1]}'
CALLS = {
    "hermes": f'Let me see.\n<tool_call>\n{{"name": "f",\n "arguments": {ARGS}}}\n</tool_call>\n<tool_call>{{"name": "f", "arguments": {ARGS}}}</tool_call>',
    "mistral_nemo": f'[TOOL_CALLS][{{"name": "f", "arguments": {ARGS}, "id": "1"}}, {{"name": "f", "arguments": {ARGS}}}]',
    "command_r7b": f'<|START_ACTION|>[{{"tool_call_id": "0", "tool_name": "f", "parameters": {ARGS}}}]<|END_ACTION|>',
    "deepseek_r1": f"<｜tool▁calls▁begin｜><｜tool▁call▁begin｜>function<｜tool▁sep｜>f\n```json\n{ARGS}\n```<｜tool▁call▁end｜>",
    "firefunction_v2": f'Wait functools[{{"name": "f", "arguments": {ARGS}}}]',
    "functionary_v3_1": f"<function=f>{ARGS}</function>",
    "functionary_v3_2": f">>>all\nWait>>>f\n{ARGS}>>>f\n{ARGS}",
    "llama_3_builtin": f"<|python_tag|>f.call({ARGS})",
    "llama_3_code": "<|python_tag|>print(1)",
    "generic": f'{{"tool_call": {{"name": "f", "arguments": {ARGS}}}}}',
    "generic_parallel": f'{{"tool_calls": [{{"name": "f", "arguments": {ARGS}}}]}}',
    "llama_3": f'{{"type": "function", "name": "f",\n "parameters": {ARGS}}}',
    None: 'The word "name" and [TOOL_CALLS] alone, {"tool_call": broken',
}

"""Prompts in every named format, and template families named from short texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import chat

#: A conversation made up for the test.
TALK = [("system", " Be brief. "), ("user", "Hi"), ("assistant", "  Hello  "), ("user", " More? ")]

EXPECTED = {
    "chatml": "<|im_start|>system\n Be brief. <|im_end|>\n<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n  Hello  <|im_end|>\n<|im_start|>user\n More? <|im_end|>\n<|im_start|>assistant\n",
    "openchat": " Be brief. <|end_of_turn|>GPT4 Correct User: Hi<|end_of_turn|>GPT4 Correct Assistant:   Hello  <|end_of_turn|>GPT4 Correct User:  More? <|end_of_turn|>GPT4 Correct Assistant:",
    "llama2": "[INST]  Be brief. \nHi [/INST]  Hello  </s>[INST]  More?  [/INST]",
    "llama2-sys": "[INST] <<SYS>>\n Be brief. \n<</SYS>>\n\nHi [/INST]  Hello  </s>[INST]  More?  [/INST]",
    "llama2-sys-bos": "[INST] <<SYS>>\n Be brief. \n<</SYS>>\n\nHi [/INST]  Hello  </s><s>[INST]  More?  [/INST]",
    "llama2-sys-strip": "[INST] <<SYS>>\nBe brief.\n<</SYS>>\n\nHi [/INST]Hello</s>[INST] More? [/INST]",
    "mistral-v1": " [INST]  Be brief. \n\nHi [/INST]   Hello  </s> [INST]  More?  [/INST]",
    "mistral-v3": "[INST]  Be brief. \n\nHi[/INST] Hello</s>[INST]  More? [/INST]",
    "mistral-v3-tekken": "[INST] Be brief. \n\nHi[/INST]  Hello  </s>[INST] More? [/INST]",
    "mistral-v7": "[SYSTEM_PROMPT]  Be brief. [/SYSTEM_PROMPT][INST] Hi[/INST]   Hello  </s>[INST]  More? [/INST]",
    "gemma": "<start_of_turn>user\nBe brief.\n\nHi<end_of_turn>\n<start_of_turn>model\nHello<end_of_turn>\n<start_of_turn>user\nMore?<end_of_turn>\n<start_of_turn>model\n",
    "orion": "Human:  Be brief. \n\nHi\n\nAssistant: </s>  Hello  </s>Human:  More? \n\nAssistant: </s>",
    "monarch": "system\n Be brief. </s>\n<s>user\nHi</s>\n<s>assistant\n  Hello  </s>\n<s>user\n More? </s>\n<s>assistant\n",
    "gigachat": "<s> Be brief. <|message_sep|>user<|role_sep|>Hi<|message_sep|>available functions<|role_sep|>[]<|message_sep|>assistant<|role_sep|>  Hello  <|message_sep|>"
    "user<|role_sep|> More? <|message_sep|>available functions<|role_sep|>[]<|message_sep|>assistant<|role_sep|>",
    "llama3": "".join(f"<|start_header_id|>{r}<|end_header_id|>\n\n{t.strip()}<|eot_id|>" for r, t in TALK) + "<|start_header_id|>assistant<|end_header_id|>\n\n",
}


@pytest.fixture(scope="module")
def talks(spark):
    late_system = [("assistant", "A"), ("system", "S"), ("assistant", "B"), ("user", "C"), ("user", "D")]
    return spark.createDataFrame([("talk", TALK), ("late", late_system), ("none", [])], "name string, messages array<struct<role: string, content: string>>")


def test_formats(talks):
    rows = talks.select("name", *(chat.render_chat(F.col("messages"), t).alias(t) for t in chat.TEMPLATE_NAMES)).collect()
    prompts = {r["name"]: r.asDict() for r in rows}
    assert len(chat.TEMPLATE_NAMES) == 33
    assert {name: prompts["talk"][name] for name in EXPECTED} == EXPECTED
    assert prompts["late"]["orion"] == "A</s>B</s>Human: S\n\nC\n\nAssistant: </s>Human: D\n\nAssistant: </s>"
    assert prompts["late"]["gigachat"].count("S") == 0
    assert prompts["none"]["llama2"] == "[INST] " and prompts["none"]["gemma"] == "<start_of_turn>model\n" and prompts["none"]["mistral-v3"] == ""
    with pytest.raises(ValueError):
        chat.render_chat(F.col("messages"), "unheard-of")


def test_template_families(spark):
    # made up for the test: the marks of each family in a few words
    texts = {
        "say <|im_start|> role": "chatml", "<|im_start|> role <|im_sep|>": "phi4", "[INST] [SYSTEM_PROMPT]": "mistral-v7", "x ' [INST] ' + system_message": "mistral-v1",
        '{{ "[INST]" }} [AVAILABLE_TOOLS]': "mistral-v3-tekken", "'[INST]' [AVAILABLE_TOOLS]": "mistral-v3", "[INST] content.strip() <<SYS>>": "llama2-sys-strip", "[INST]": "llama2", "mistral something": "llama2",
        "<|user|> <|assistant|>": "glmedge", "<|user|> <|endoftext|>": "zephyr", "USER: ASSISTANT: ": "vicuna", "gemma": "gemma", "plain text": "unknown", "": "unknown",
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat.detect_template(F.col("text")).alias("family")).collect()
    assert {r.text: r.family for r in found} == texts

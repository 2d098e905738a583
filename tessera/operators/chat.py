"""Chat structures: role mapping, message arrays, named prompt formats and template detection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import map_role, strip_ws


class ChatFormat(NamedTuple):
    """How a family of models wants a conversation written.

    `forms` gives for each role the text before and after a message, with `True` as third
    value if the message is trimmed; `*` is any other role, and a role without a form is
    left out.  `{role}` stands for the role's name, `{Role}` for the same with a capital.
    """

    forms: dict[str, tuple]
    answer: str = ""  # opens the assistant's next message
    start: str = ""  # starts the prompt
    first: str = ""  # before the first message
    turn: str = ""  # before a message that follows an answer
    between: str = ""  # before every message but the first
    system_into: str | None = None  # the role whose next message takes in the system message; `*` for all but the assistant
    system_anywhere: bool = True  # whether a system message counts if it isn't the first one


def _instruct(opening: str, closing: str, answer: str = "", trim: bool = False) -> ChatFormat:
    """Turns of instructions, each opened once and closed by the user's message."""
    return ChatFormat({"system": ("", "\n\n"), "user": ("", closing), "*": (answer, "</s>", trim)}, first=opening, turn=opening)


def _instruct_system(before: str, after: str, trim: bool = False, turn: str = "[INST] ") -> ChatFormat:
    """Turns of instructions whose system message has marks of its own."""
    return ChatFormat({"system": (before, after, trim), "user": ("", " [/INST]", trim), "*": ("", "</s>", trim)}, start="[INST] ", turn=turn)


SYS = ("<<SYS>>\n", "\n<</SYS>>\n\n")

#: The marks of each named format.
CHAT_FORMATS: dict[str, ChatFormat] = {
    "chatml": ChatFormat({"*": ("<|im_start|>{role}\n", "<|im_end|>\n")}, answer="<|im_start|>assistant\n"),
    "mistral-v7": ChatFormat({"system": ("[SYSTEM_PROMPT] ", "[/SYSTEM_PROMPT]"), "user": ("[INST] ", "[/INST]"), "*": (" ", "</s>")}),
    "phi3": ChatFormat({"*": ("<|{role}|>\n", "<|end|>\n")}, answer="<|assistant|>\n"),
    "phi4": ChatFormat({"*": ("<|im_start|>{role}<|im_sep|>", "<|im_end|>")}, answer="<|im_start|>assistant<|im_sep|>"),
    "falcon3": ChatFormat({"*": ("<|{role}|>\n", "\n")}, answer="<|assistant|>\n"),
    "zephyr": ChatFormat({"*": ("<|{role}|>\n", "<|endoftext|>\n")}, answer="<|assistant|>\n"),
    "openchat": ChatFormat({"system": ("", "<|end_of_turn|>"), "*": ("GPT4 Correct {Role}: ", "<|end_of_turn|>")}, answer="GPT4 Correct Assistant:"),
    "vicuna": ChatFormat({"system": ("", "\n\n"), "user": ("USER: ", "\n"), "assistant": ("ASSISTANT: ", "</s>\n")}, answer="ASSISTANT:"),
    "vicuna-orca": ChatFormat({"system": ("SYSTEM: ", "\n"), "user": ("USER: ", "\n"), "assistant": ("ASSISTANT: ", "</s>\n")}, answer="ASSISTANT:"),
    "deepseek": ChatFormat({"system": ("", ""), "user": ("### Instruction:\n", "\n"), "assistant": ("### Response:\n", "\n<|EOT|>\n")}, answer="### Response:\n"),
    "command-r": ChatFormat({"system": ("<|START_OF_TURN_TOKEN|><|SYSTEM_TOKEN|>", "<|END_OF_TURN_TOKEN|>", True), "user": ("<|START_OF_TURN_TOKEN|><|USER_TOKEN|>", "<|END_OF_TURN_TOKEN|>", True), "assistant": ("<|START_OF_TURN_TOKEN|><|CHATBOT_TOKEN|>", "<|END_OF_TURN_TOKEN|>", True)}, answer="<|START_OF_TURN_TOKEN|><|CHATBOT_TOKEN|>"),
    "llama3": ChatFormat({"*": ("<|start_header_id|>{role}<|end_header_id|>\n\n", "<|eot_id|>", True)}, answer="<|start_header_id|>assistant<|end_header_id|>\n\n"),
    "chatglm3": ChatFormat({"*": ("<|{role}|>\n ", "")}, answer="<|assistant|>", start="[gMASK]sop"),
    "chatglm4": ChatFormat({"*": ("<|{role}|>\n", "")}, answer="<|assistant|>", start="[gMASK]<sop>"),
    "glmedge": ChatFormat({"*": ("<|{role}|>\n", "")}, answer="<|assistant|>"),
    "minicpm": ChatFormat({"user": ("<用户>", "<AI>", True), "*": ("", "", True)}),
    "deepseek2": ChatFormat({"system": ("", "\n\n"), "user": ("User: ", "\n\n"), "assistant": ("Assistant: ", "<｜end▁of▁sentence｜>")}, answer="Assistant:"),
    "deepseek3": ChatFormat({"system": ("", "\n\n"), "user": ("<｜User｜>", ""), "assistant": ("<｜Assistant｜>", "<｜end▁of▁sentence｜>")}, answer="<｜Assistant｜>"),
    "exaone3": ChatFormat({"system": ("[|system|]", "[|endofturn|]\n", True), "user": ("[|user|]", "\n", True), "assistant": ("[|assistant|]", "[|endofturn|]\n", True)}, answer="[|assistant|]"),
    "rwkv-world": ChatFormat({"user": ("User: ", "\n\nAssistant:"), "*": ("", "\n\n")}),
    "granite": ChatFormat({"*": ("<|start_of_role|>{role}<|end_of_role|>", "<|end_of_text|>\n")}, answer="<|start_of_role|>assistant<|end_of_role|>\n"),
    "megrez": ChatFormat({"*": ("<|role_start|>{role}<|role_end|>", "<|turn_end|>")}, answer="<|role_start|>assistant<|role_end|>"),
    "llama2": _instruct_system("", "\n"),
    "llama2-sys": _instruct_system(*SYS),
    "llama2-sys-bos": _instruct_system(*SYS, turn="<s>[INST] "),
    "llama2-sys-strip": _instruct_system(*SYS, trim=True),
    "mistral-v1": _instruct(" [INST] ", " [/INST]", " "),
    "mistral-v3": _instruct("[INST] ", "[/INST]", " ", trim=True),
    "mistral-v3-tekken": _instruct("[INST]", "[/INST]"),
    "gemma": ChatFormat({"assistant": ("<start_of_turn>model\n", "<end_of_turn>\n", True), "*": ("<start_of_turn>{role}\n", "<end_of_turn>\n", True)}, answer="<start_of_turn>model\n", system_into="*"),
    "orion": ChatFormat({"user": ("Human: ", "\n\nAssistant: </s>"), "*": ("", "</s>")}, system_into="user"),
    "monarch": ChatFormat({"*": ("{role}\n", "</s>\n")}, answer="<s>assistant\n", between="<s>"),
    "gigachat": ChatFormat(
        {"system": ("", "<|message_sep|>"), "user": ("user<|role_sep|>", "<|message_sep|>available functions<|role_sep|>[]<|message_sep|>"), "assistant": ("assistant<|role_sep|>", "<|message_sep|>")},
        answer="assistant<|role_sep|>", start="<s>", system_anywhere=False,
    ),
}
TEMPLATE_NAMES = tuple(CHAT_FORMATS)


def message_array(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turn, role, content) rows -> one row per key with messages ordered by turn."""
    return turns.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("turn", "role", "content"))),
            lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")),
        ).alias("messages")
    )


def _named(text: str, role: Column) -> Column:
    capital = F.concat(F.upper(F.substring(role, 1, 1)), role.substr(F.lit(2), F.length(role)))
    return F.replace(F.replace(F.lit(text), F.lit("{role}"), role), F.lit("{Role}"), capital) if "{" in text else F.lit(text)


def render_chat(messages: Column, template: str, add_generation_prompt: bool = True) -> Column:
    """Render an array<struct<role, content>> in a named format.

    Each message is written by itself: what stands around it follows from its own role
    and that of its neighbour, so long conversations take linear time.
    """
    if template not in CHAT_FORMATS:
        raise ValueError(f"unknown chat template {template!r}")
    style = CHAT_FORMATS[template]
    nothing = F.lit("")

    def form(role: Column, content: Column) -> Column:
        def written(before: str, after: str, trim: bool = False) -> Column:
            return F.concat(_named(before, role), strip_ws(content) if trim else content, _named(after, role))

        other = written(*style.forms["*"]) if "*" in style.forms else nothing
        known = [(name, written(*marks)) for name, marks in style.forms.items() if name != "*"]
        for name, text in reversed(known):
            other = F.when(role == name, text).otherwise(other)
        return other

    if style.system_into:
        messages = _with_system(messages, style.system_into, trim=style.forms["*"][2:] == (True,))

    def piece(message: Column, place: Column) -> Column:
        answered = ~F.get(messages, place - 1)["role"].isin("system", "user")
        opening = F.when(place == 0, F.lit(style.first)).otherwise(F.concat(F.lit(style.between), F.when(answered, F.lit(style.turn)).otherwise(nothing)))
        text = F.concat(opening, form(message["role"], F.coalesce(message["content"], nothing)))
        return text if style.system_anywhere else F.when((message["role"] == "system") & (place > 0), nothing).otherwise(text)

    end = F.lit(style.answer if add_generation_prompt else "")
    return F.concat(F.lit(style.start), F.array_join(F.transform(messages, piece), ""), end)


def _with_system(messages: Column, role: str, trim: bool) -> Column:
    """The messages without system ones, whose texts stand in front of the next message that takes them in."""
    places = F.sequence(F.lit(0), F.size(messages) - 1)
    takes = (lambda r: ~r.isin("system", "assistant")) if role == "*" else (lambda r: r == role)
    systems = F.filter(places, lambda i: F.get(messages, i)["role"] == "system")
    takers = F.filter(places, lambda i: takes(F.get(messages, i)["role"]))
    given = F.transform(systems, lambda s: F.struct(s.alias("system"), F.array_min(F.filter(takers, lambda t: t > s)).alias("taker")))
    clean = (lambda text: strip_ws(text)) if trim else (lambda text: text)

    def joined(message: Column, place: Column) -> Column:
        system = clean(F.get(messages, F.array_max(F.filter(given, lambda g: g["taker"] == place))["system"])["content"])
        content = clean(F.coalesce(message["content"], F.lit("")))
        return F.struct(message["role"].alias("role"), F.when(system != "", F.concat(system, F.lit("\n\n"), content)).otherwise(content).alias("content"))

    return F.when(F.size(messages) == 0, messages).otherwise(F.filter(F.transform(messages, joined), lambda m: m["role"] != "system"))


#: Texts that a template of each family holds, all of them; the first family that fits counts.
TEMPLATE_MARKS: list[tuple[str, tuple[str, ...]]] = [
    ("phi4", ("<|im_start|>", "<|im_sep|>")),
    ("chatml", ("<|im_start|>",)),
    ("mistral-v7", ("[INST]", "[SYSTEM_PROMPT]")),
    ("mistral-v1", ("' [INST] ' + system_message",)),
    ("mistral-v1", (" [INST]", "[AVAILABLE_TOOLS]")),
    ("mistral-v3-tekken", ('"[INST]"', "[AVAILABLE_TOOLS]")),
    ("mistral-v3", ("[INST]", "[AVAILABLE_TOOLS]")),
    ("llama2-sys-strip", ("[INST]", "content.strip()")),
    ("llama2-sys-bos", ("[INST]", "bos_token + '[INST]")),
    ("llama2-sys", ("[INST]", "<<SYS>>")),
    ("llama2", ("[INST]",)),
    ("phi3", ("<|assistant|>", "<|end|>")),
    ("falcon3", ("<|assistant|>", "<|user|>", "</s>")),
    ("glmedge", ("<|assistant|>", "<|user|>")),
    ("zephyr", ("<|user|>", "<|endoftext|>")),
    ("monarch", ("bos_token + message['role']",)),
    ("gemma", ("<start_of_turn>",)),
    ("orion", ("'\\n\\nAssistant: ' + eos_token",)),
    ("openchat", ("GPT4 Correct ",)),
    ("vicuna-orca", ("USER: ", "ASSISTANT: ", "SYSTEM: ")),
    ("vicuna", ("USER: ", "ASSISTANT: ")),
    ("deepseek", ("### Instruction:", "<|EOT|>")),
    ("command-r", ("<|START_OF_TURN_TOKEN|>", "<|USER_TOKEN|>")),
    ("llama3", ("<|start_header_id|>", "<|end_header_id|>")),
    ("chatglm3", ("[gMASK]sop",)),
    ("chatglm4", ("[gMASK]<sop>",)),
    ("minicpm", ("<用户>",)),
    ("deepseek2", ("'Assistant: ' + message['content'] + eos_token",)),
    ("deepseek3", ("<｜Assistant｜>", "<｜User｜>", "<｜end▁of▁sentence｜>")),
    ("exaone3", ("[|system|]", "[|assistant|]", "[|endofturn|]")),
    ("rwkv-world", ("rwkv-world",)),
    ("granite", ("<|start_of_role|>",)),
    ("gigachat", ("message['role'] + additional_special_tokens[0] + message['content'] + additional_special_tokens[1]",)),
    ("megrez", ("<|role_start|>",)),
]


def detect_template(text: Column) -> Column:
    """Family of a template's text: its exact name, or the first one whose marks it holds; else `unknown`."""
    body = F.when(text.startswith("mistral"), F.concat(text, F.lit("[INST]"))).otherwise(text)
    holds = [(family, [F.contains(body, F.lit(mark)) for mark in marks]) for family, marks in TEMPLATE_MARKS]
    found = F.when(text.isin(*TEMPLATE_NAMES), text)
    for family, marks in holds:
        found = found.when(F.array_min(F.array(*marks)), F.lit(family))
    return found.otherwise(F.lit("unknown"))


def standard_turns(chat: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """chat_turns rows -> (conv_id, turn, role, content, sent_at) with standard role names."""
    return chat.select("conv_id", "turn", map_role(F.col("sender"), keep_unknown).alias("role"), F.col("value").alias("content"), "sent_at", "tool_calls")

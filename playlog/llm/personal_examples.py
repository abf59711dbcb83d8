"""Generate synthetic training data for the default PII model, for users who have no labelled text.

All values are randomly generated. Hard negatives such as version numbers, prices and ordinary dates are unlabelled.
"""

import random
import re
import string
from collections.abc import Iterator

from playlog.llm.span_features import MONTHS, STREET_SUFFIXES, luhn_sum

LabelledExample = tuple[str, list[tuple[str, int, int]]]

# Maps each kind to its context prefixes and value templates, with alternatives separated by |. In templates, # is a
# digit, N is a digit from 2 to 9, H is a hex digit, and <name> is expanded by ``_render_placeholder``.
PII_TEMPLATES = {
    "email": (
        "|||mail |E-mail: |<|mailto:",
        "<word>@<word>.<tld>|<word>.<word>@<word>.<tld>|<local>@<local>.<tld>|<local>@<local>.<word>.<tld>"
        "|<local>.<local>@<local>.<word>.<tld>|<local>+<word>@<word>-<word>.<tld>|<word>-<local>@<word>.co.uk"
        "|<local> [at] <word> [dot] <tld>|<word>.<word> (at) <word> (dot) <tld>|<local>[at]<word>.<tld>",
    ),
    "ip": (
        "||from |host=|IP: ",
        "<byte>.<byte>.<byte>.<byte>|10.<byte>.<byte>.<byte>|2001:db8:HHHH:HHH:HHHH:HH:HHHH:HHHH",
    ),
    "card": ("||card |Visa: ", "<card>"),
    "phone": (
        "|||call |Tel. |phone: ",
        "+1 (###) ###-####|(N##) ###-####|N##-###-####|N##.###.####|1-N##-###-####|+N# ## #### ####|+N# ### #######"
        "|+1-N##-###-####|+N###########|0N ## ## ## ##|0N# #### ####|+1 N## ### ####",
    ),
    "national_id": ("|SSN |ID: ", "###-##-####"),
    "bank_account": (
        "|account |iban: ",
        "<country>## #### #### #### #### ##|<country>## #### #### #### #### ####|<country>####################",
    ),
    "birth_date": ("born |born on |DOB: |date of birth: ", "<date>"),
    "address": (
        "|at |Address: ",
        "<number> <Word> <street>|<number> <Word> <Word> <street>",
    ),
    "name": (
        "Mr. |Mr |Mrs. |Ms. |Dr. |Dr |Prof. |Herr |Frau |Mme |Sr. |Sra. |Dear |Name: |my name is |Dear Mr. ",
        "<Word>|<Word> <Word>|<Word> <Word>|<Word> <Word>-<Word>",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "<number>|<number>|19##|20##|#####|########|##########|<bad_card>|<date>|on <date>|<date> ##:##:##|##:##"
    "|#.#|Version #.#.|v#.##.#|#.#.#|<WORD> <WORD>-<WORD> #.#|<WORD>-#.#|N##.N###.#.##|#.#.#.#.#.#|<word>##"
    "|$<number>.##|<number>,###,###|##%|#.######|<number> <Word>|<number> <Word> <Word>|(c) 20## <Word> <Word>"
    "|19##-20##|###-###|(<number>)|[<number>]|<number> <number> <number> <number>|+<number>|# + # = ##"
    "|ISBN 978-#-##-######-#|@<word>|<word> @ <number>|<word>@<word>|https://<word>.<tld>/<word>/<number>"
    '|token = "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"|HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH|<digest>|"<digest>"'
    "|the name of <word>|name is <word>|Dear <word>|name. <Word>|Dr <word>|<Word> <street>"
)
TRAILING_PUNCTUATION = [
    "",
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ",",
    ";",
    ")",
    "!",
    "?",
    '"',
    "!!",
    "***",
    "###",
    " |",
    "$$",
    "%%",
]


def generate_synthetic_examples(
    num_examples: int, seed: int = 0
) -> Iterator[LabelledExample]:
    """Yield synthetic sentences with their (kind, start, end) PII spans."""
    rng = random.Random(seed)
    for _ in range(num_examples):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.choice([1, 1, 2])):
            if rng.random() < 0.4:
                text += _render_template(HARD_NEGATIVE_TEMPLATES, rng)
            else:
                kind = rng.choice([*PII_TEMPLATES, "email", "phone"])
                text += rng.choice(PII_TEMPLATES[kind][0].split("|"))
                value = _render_template(PII_TEMPLATES[kind][1], rng)
                spans.append((kind, len(text), len(text) + len(value)))
                text += (
                    value.upper() if kind == "email" and rng.random() < 0.1 else value
                )
            text += f"{rng.choice(TRAILING_PUNCTUATION)} {_generate_filler(rng)}"
        yield text, spans


def _generate_filler(rng: random.Random) -> str:
    templates = (
        "<word>|<word>|<word>|<word>,|<word>.|<word>. <Word>|<WORD>|the|of|on|at|is"
    )
    return "".join(
        f"{_render_template(templates, rng)} "
        for _ in range(rng.choice([0, 1, 2, 2, 3]))
    )


def _render_template(templates: str, rng: random.Random) -> str:
    template = rng.choice(templates.split("|"))
    return re.sub(
        r"<\w+>|#|(?<![A-GI-Z])[NH](?![a-z])",
        lambda match: _render_placeholder(match[0], rng),
        template,
    )


def _render_placeholder(placeholder: str, rng: random.Random) -> str:
    match placeholder.strip("<>"):
        case "#" | "N" | "H":
            return rng.choice(
                {"#": string.digits, "N": "23456789", "H": "0123456789abcdef"}[
                    placeholder
                ]
            )
        case "word" | "Word" | "WORD" as casing:
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            return {"word": word, "Word": word.title(), "WORD": word.upper()}[casing]
        case "local":
            return _render_template(
                "<word>|<word>|<Word>|<word>#|<word>_<word>|##", rng
            )
        case "tld":
            return rng.choice(
                ["com", "com", "org", "net", "edu", "de", "fr", "es", "io"]
            )
        case "country":
            return rng.choice(["DE", "FR", "ES", "GB", "IT"])
        case "street":
            return rng.choice(STREET_SUFFIXES).title()
        case "byte":
            return str(rng.randrange(rng.choice([10, 256, 256, 256])))
        case "number":
            return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
        case "digest":
            return _render_template("H" * 40, rng).upper()
        case "date":
            month = rng.choice(MONTHS).title()
            return _render_template(
                f"19##-0#-1#|0#/1#/19##|2#.0#.19##|{month} 1#, 19##|N {month} 19##", rng
            )
        case "card" | "bad_card" as variant:
            digits = _render_template(
                "4##############|5##############|3#############|###############", rng
            )
            digits += str(
                (-luhn_sum(digits + "0") + (variant == "bad_card") * rng.randint(1, 9))
                % 10
            )
            return rng.choice(["", " ", "-"]).join(re.findall(".{1,4}", digits))
    raise ValueError(f"Unknown part {placeholder}")

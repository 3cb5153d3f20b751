"""Synthetic training examples for the PII tagger, used when the corpus has no annotations.

Synthetic names, numbers and secrets are injected into corpus excerpts at known offsets. Each name appears once with a
context cue and is then repeated without one; hard negatives have no cue and are repeated just as often. Only the skip
edges can distinguish the two, which provides the training signal for their potentials.
"""

import random
import string
from collections.abc import Sequence

# Context templates for each entity kind; {} is the entity placeholder.
_CONTEXT_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Dr {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
        "signed by {}",
        "written by {}",
        "Name: {}",
        "Regards, {}",
        "Herr {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "Señor {}",
        "Señora {}",
    ),
    "account": ("{}", "{}", "{}", "account {}", "card number {}", "IBAN {}", "SSN: {}"),
    "telephone": ("{}", "call {}", "Tel. {}", "phone: {}", "fax {}"),
    "secret": (
        "{}",
        "{}",
        'token = "{}"',
        "api_key={}",
        "password={}",
        "secret: '{}'",
        "Bearer {}",
    ),
}

# Value formats per kind: # = digit, A = uppercase letter, x = hex digit, X = uppercase or digit, * = alphanumeric.
_ENTITY_FORMATS = {
    "account": (
        "#" * 16,
        "#" * 13,
        "#### #### #### ####",
        "####-####-####-####",
        "###-##-####",
        "AA" + "#" * 20,
    ),
    "telephone": (
        "###-###-####",
        "(###) ###-####",
        "###.###.####",
        "### ### ####",
        "#### #######",
    ),
    "secret": (
        "x" * 16,
        "x" * 32,
        "x" * 40,
        "x" * 64,
        "AAAA" + "X" * 16,
        "*" * 24,
        "*" * 36,
    ),
    None: (
        "#",
        "##",
        "###",
        "####",
        "#.#",
        "##.##",
        "#,###",
        "####-##-##",
        "##:##",
        "A#",
        "##%",
        "###.##.#.###",
    ),
}
_ALPHABETS = {
    "#": string.digits,
    "A": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "X": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Common given names, which act as a context cue when they precede a surname.
_GIVEN_NAMES = (
    "Ahmed",
    "Alice",
    "Anna",
    "Carlos",
    "David",
    "Elena",
    "Emma",
    "Fatima",
    "Hans",
    "James",
    "Jane",
    "Jean",
    "John",
    "Juan",
    "Laura",
    "Maria",
    "Marie",
    "Mary",
    "Michael",
    "Olga",
    "Paul",
    "Peter",
    "Pierre",
    "Priya",
    "Robert",
    "Sarah",
    "Sofia",
    "Thomas",
    "William",
    "Yuki",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{}",
    "{}",
    "the {}",
    "in {}",
    "is {}",
    "by {}",
    "of {}",
    "Title: {}",
    "yes, {}",
    "etc. {}",
)
_MENTION_COUNTS = (0, 0, 1, 1, 2, 3, 8)

# (template with a {} placeholder, entity value, entity kind or None for non-PII)
_Mention = tuple[str, str, str | None]


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.choice((3, 4, 5, 6, 7, 8, 10, 13)))
    )


def _random_entity_value(rng: random.Random, kind: str | None) -> str:
    return "".join(
        rng.choice(_ALPHABETS.get(char, char))
        for char in rng.choice(_ENTITY_FORMATS[kind])
    )


def _make_person_mentions(rng: random.Random) -> list[_Mention]:
    surname = _random_word(rng).title()
    rare_name = _random_word(rng).title()
    template = rng.choice(_CONTEXT_TEMPLATES["name"])
    full_name = f"{rng.choice(_GIVEN_NAMES)} {surname}"
    candidates = [
        (template, name)
        for name in (surname, surname, f"{rare_name} {surname}", full_name)
    ]
    first_mention = rng.choice([*candidates, ("{}", full_name)])
    return [
        (*first_mention, "name"),
        *[("{}", surname, "name")] * rng.choice(_MENTION_COUNTS),
    ]


def _make_hard_negative(rng: random.Random) -> list[_Mention]:
    word = _random_word(rng).title()
    filler = _random_word(rng)
    heading = " ".join(
        _random_word(rng).title() for _ in range(rng.choice((1, 1, 2, 4, 12)))
    )
    long_word = rng.choice([filler * 3, (filler * 2).upper(), word + filler * 2])
    repeated_words = rng.choice([" ", f" {filler}.\n"]).join(
        [word] * rng.randint(3, 20)
    )
    first_value = rng.choice(
        [
            word,
            word,
            word,
            f"{heading} {word}",
            heading,
            long_word,
            long_word,
            repeated_words,
        ]
    )
    return [
        (rng.choice(_HARD_NEGATIVE_TEMPLATES), first_value, None),
        *[("{}", word, None)] * rng.choice(_MENTION_COUNTS),
    ]


def _make_example(rng: random.Random, excerpt: str) -> dict:
    # Drop words with digits: they could be real PII, which must not be labeled as negative examples.
    words = [
        word for word in excerpt.split() if not any(char.isdigit() for char in word)
    ]
    words += [
        _random_word(rng) + rng.choice(["", "", "", ",", "."])
        for _ in range(30 - len(words))
    ]
    kind = rng.choice(["account", "telephone", "secret"])
    mentions = [
        (rng.choice(_CONTEXT_TEMPLATES[kind]), _random_entity_value(rng, kind), kind),
        ("{}", _random_entity_value(rng, None), None),
    ]
    mentions += (
        _make_person_mentions(rng) + _make_hard_negative(rng) + _make_hard_negative(rng)
    )
    mentions_by_position = dict(
        zip(rng.sample(range(len(words)), len(mentions)), mentions)
    )

    text, spans = "", []
    for position, word in enumerate(words):
        if position in mentions_by_position:
            template, entity, kind = mentions_by_position[position]
            start = len(text) + template.index("{}")
            spans += (
                [{"kind": kind, "start": start, "end": start + len(entity)}]
                if kind
                else []
            )
            text += template.format(entity) + rng.choice(
                [" ", " ", " ", " ", ", ", ". ", ".\n"]
            )
        text += word + rng.choice(" " * 19 + "\n")
    ends_with_entity = rng.random() < 0.2
    return {
        "text": text[: spans[-1]["end"]] if ends_with_entity else text,
        "spans": spans,
    }


def generate_synthetic_examples(
    excerpts: Sequence[str], n_examples: int, seed: int
) -> list[dict]:
    """Generate rows of ``text`` and ``spans``, cycling through excerpts. Random words pad short or missing ones."""
    rng = random.Random(seed)
    return [
        _make_example(rng, excerpts[i % len(excerpts)] if excerpts else "")
        for i in range(n_examples)
    ]

"""Synthetic training data for the PII tagger, for use when no annotated corpus is available.

Synthetic names, addresses and numbers are inserted among corpus lines. Each is introduced once with a context cue
and mentioned again without one. Synthetic places, products and order numbers serve as hard negatives with the same
uncued mentions, so the tagger can separate them only by propagating the cue's evidence across the text. Some values
are lowercase or in a caseless script, so the tagger treats capitalisation as a signal rather than a requirement.
"""

import random
from collections.abc import Sequence

Span = tuple[str, int, int]
Example = tuple[str, list[Span]]

# Templates that introduce each kind of PII, in English, German, French and Spanish.
PII_TEMPLATES = {
    "name": (
        "My name is {}.",
        "Name: {}",
        "Dear {},",
        "Mr {} agreed.",
        "Mr. {} called.",
        "Mrs {} left.",
        "Mrs. {} wrote.",
        "Ms {} replied.",
        "Ms. {} asked.",
        "Dr {} is in.",
        "Dr. {} signed.",
        "Prof. {} spoke.",
        "Kind regards, {}",
        "Please contact {} today.",
        "Contact: {}",
        "It was written by {}.",
        "The patient {} came back.",
        "Mein Name ist {}.",
        "Herr {} kam.",
        "Frau {} schrieb.",
        "Je m'appelle {}.",
        "Monsieur {} arrive.",
        "Madame {} part.",
        "Me llamo {}.",
        "El señor {} vino.",
        "La señora {} habló.",
    ),
    "address": (
        "She lives at {}.",
        "Address: {}",
        "Send it to {}.",
        "We moved to {} last year.",
        "Adresse: {}",
        "Dirección: {}",
    ),
    "number": (
        "Passport number {} expires soon.",
        "My account number is {}.",
        "Account: {}",
        "SSN {}",
        "SSN: {}",
        "Phone: {}",
        "Tel. {}",
        "Call me on {}.",
        "Card number {} was used.",
        "IBAN {}",
        "IBAN: {}",
        "Date of birth: {}",
        "He was born on {}.",
        "Telefon: {}",
        "Téléphone: {}",
        "Teléfono: {}",
    ),
}
# Templates that introduce hard negatives: values that resemble PII but are not.
NON_PII_TEMPLATES = {
    "name": (
        "The city of {} grew.",
        "{} Ltd opened a shop.",
        "Install {} first.",
        "A flight to {} was late.",
    ),
    "address": ("See chapter {}.", "The top {} list is out."),
    "number": (
        "Order {} has shipped.",
        "Version {} is out.",
        "It sold {} copies.",
        "Updated on {}.",
    ),
}
NEUTRAL_TEMPLATES = (
    "{} was there.",
    "We heard about {} again.",
    "Nothing is known of {}.",
    "Then {} came up.",
    "{}",
)
STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane", "Drive", "Square")
# Formats for street types that precede the name: {0} is the house number, {1} the street type and {2} the name.
STREET_FORMATS = {
    "rue": "{0} {1} de la {2}",
    "avenue": "{0} {1} du {2}",
    "place": "{0} {1} des {2}",
    "Calle": "{1} de la {2} {0}",
    "Platz": "{1} der {2} {0}",
}
NUMBER_FORMATS = (
    "###-##-####",
    "###-####",
    "###-###-####",
    "########",
    "X#######",
    "####-##-##",
)
# Card and bank account numbers are PII without a cue, even if a typo invalidates their checksum.
ACCOUNT_FORMATS = ("################", "####-####-####-####", "XX####################")
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Code point ranges of Hebrew, Arabic, Devanagari, Chinese and Korean letters.
CASELESS_SCRIPTS = (
    (0x5D0, 0x5EB),
    (0x628, 0x63B),
    (0x915, 0x93A),
    (0x4E00, 0x9FA6),
    (0xAC00, 0xD7A4),
)
LINES_PER_EXAMPLE = 2


def planted_examples(lines: Sequence[str], count: int, seed: int) -> list[Example]:
    """Generate ``count`` texts with labelled spans, using any corpus ``lines`` as non-PII filler."""
    rng = random.Random(seed)
    return [_generate_example(rng, lines or [""]) for _ in range(count)]


def _generate_example(rng: random.Random, lines: Sequence[str]) -> Example:
    """Generate one example from (prefix, value, suffix, label) sentences, where the label is None for non-PII."""
    sentences = [
        (line, "", "", None) for line in rng.choices(lines, k=LINES_PER_EXAMPLE)
    ]
    if rng.random() < 0.3:
        # Even rare words recur in long texts, so repetition alone must not mark a word as a name.
        rare_words = (
            " ".join(
                _generate_value(rng, kind, False)
                for kind in ("name", "name", "address")
            )
            .lower()
            .split()
        )
        words = rng.choice(lines).split()[: rng.choice((0, 6))] + rare_words
        words = rng.sample(words, rng.randint(1, len(words)))
        sentences.append(
            (
                " ".join(rng.choices(words, k=rng.choice((2, 4, 8)) * len(words))),
                "",
                "",
                None,
            )
        )
    filler_lines = [line for line, *_ in sentences]
    if rng.random() < 0.3:
        prefix, suffix = _generate_neutral_context(rng, lines)
        sentences.append(
            (prefix, _generate_number(rng, ACCOUNT_FORMATS), suffix, "number")
        )
    for kind in rng.choices(list(PII_TEMPLATES), weights=(4, 1, 2), k=4):
        is_pii = rng.random() < 0.45
        value = _generate_value(rng, kind, is_pii)
        lowercase = kind != "number" and rng.random() < 0.25
        value = value.lower() if lowercase else value
        label = kind if is_pii else None
        num_mentions = rng.choice((0, 0, 1, 2, 4) if is_pii else (1, 1, 2, 3, 8))
        if (
            is_pii
            and kind == "name"
            and " " in value
            and value.isascii()
            and rng.random() < 0.2
        ):
            sentences.append(
                (
                    f"Write to {value.lower().replace(' ', '.')}@example.org soon.",
                    "",
                    "",
                    None,
                )
            )
            num_mentions += 1
        elif is_pii or rng.random() < 0.3:
            prefix, suffix = rng.choice(
                (PII_TEMPLATES if is_pii else NON_PII_TEMPLATES)[kind]
            ).split("{}")
            suffix = (
                suffix
                if rng.random() < (0.8 if lowercase else 0.5)
                else _generate_neutral_context(rng, lines)[1]
            )
            sentences.append(
                (
                    prefix.lower() if lowercase and rng.random() < 0.7 else prefix,
                    value,
                    suffix,
                    label,
                )
            )
        variants = (
            [value, value.upper(), *value.split() * 2] if kind == "name" else [value]
        )
        for variant in rng.choices(variants, k=num_mentions):
            prefix, suffix = _generate_neutral_context(
                rng, rng.choice((lines, filler_lines, filler_lines[-1:]))
            )
            sentences.append(
                (
                    prefix,
                    variant.lower() if rng.random() < 0.25 else variant,
                    suffix,
                    label,
                )
            )

    # Real texts contain duplicate lines, both with and without PII.
    sentences += [
        sentence
        for sentence in sentences
        if rng.random() < (0.08 if sentence[1] else 0.2)
    ]
    rng.shuffle(sentences)
    text, spans = "", []
    for prefix, value, suffix, label in sentences:
        if label:
            spans.append((label, len(text + prefix), len(text + prefix + value)))
        text += (
            prefix
            + value
            + suffix
            + (rng.choice(" \n") if suffix.endswith(".") else "\n")
        )
    return text, spans


def _generate_neutral_context(
    rng: random.Random, lines: Sequence[str]
) -> tuple[str, str]:
    """Return a prefix and suffix without a cue, from a neutral template or a few lowercased corpus words."""
    words = rng.choice(lines).lower().split()
    if len(words) < 4 or rng.random() < 0.3:
        return tuple(rng.choice(NEUTRAL_TEMPLATES).split("{}"))
    pos = rng.randrange(2, len(words) - 1)
    return " ".join(words[pos - 2 : pos]) + " ", " " + " ".join(words[pos : pos + 2])


def _generate_value(rng: random.Random, kind: str, is_pii: bool) -> str:
    code_points = range(*rng.choice(CASELESS_SCRIPTS)) if rng.random() < 0.1 else None

    def generate_word() -> str:
        if code_points:
            return "".join(map(chr, rng.choices(code_points, k=rng.randrange(2, 6))))
        return "".join(rng.choices(SYLLABLES, k=3)).capitalize()

    if kind == "name":
        return " ".join(generate_word() for _ in range(rng.choice((1, 2, 2, 2, 3))))
    if kind == "address" and rng.random() < 0.4:
        street_type, template = rng.choice(list(STREET_FORMATS.items()))
        return template.format(
            rng.randrange(1, 300),
            street_type if is_pii else generate_word(),
            generate_word(),
        )
    if kind == "address":
        return f"{rng.randrange(1, 300)} {generate_word()} {rng.choice(STREET_SUFFIXES) if is_pii else generate_word()}"
    return _generate_number(
        rng, NUMBER_FORMATS + ACCOUNT_FORMATS if is_pii else NUMBER_FORMATS
    )


def _generate_number(rng: random.Random, formats: Sequence[str]) -> str:
    alphabets = {"#": "0123456789", "X": "ABCDEFGH"}
    return "".join(
        rng.choice(alphabets.get(char, char)) for char in rng.choice(formats)
    )

import random
import string

import pytest

from arrears.llm.secrets import Novelty, find_spans


# All keys here are made up for the test.
@pytest.mark.parametrize("text, key", [
    ("auth key qwzrtkplmnbvcxsd", "qwzrtkplmnbvcxsd"),
    ("use QwZkTrPlMxBvCjSdHg as the private key", "QwZkTrPlMxBvCjSdHg"),
    ("x9Kq2LmZ7vTb4RwY # api secret", "x9Kq2LmZ7vTb4RwY"),
])
def test_keys_without_digits_or_named_afterwards(text, key):
    assert [(kind, text[a:b]) for kind, a, b, _ in find_spans(text, Novelty())] == [("novel", key)]


@pytest.mark.parametrize("name", ["responsibilities", "getUserAuthenticationToken", "internationalization",
                                  "load_private_key_from_file", "AbstractAuthenticationProvider"])
def test_names_are_no_keys(name):
    assert find_spans(f"the auth key {name} of the login", Novelty()) == []


@pytest.mark.parametrize("text", [
    "the author sent 2024-01-15_report_v2_final to all", "her keynote was PostgreSQL-15-performance-tuning this year",
    "Monkey house: IMG_20230412_184533_HDR and others",
    # Ordinary names, even beside a sensitive word.
    "the key is getUserAccountSettings here", "auth: docs/guides/getting-started and more", "the private application_configuration file",
    "token of internationalization", "login customer_order_history_2023"])
def test_ordinary_names_are_no_secrets(text):
    assert find_spans(text, Novelty()) == []


def test_random_keys_are_found_and_names_are_not():
    rng = random.Random(9)
    novelty, letters = Novelty(), string.ascii_letters + string.digits
    keys = ["".join(rng.choices(letters, k=rng.randint(18, 44))) for _ in range(200)]
    found = sum(("novel", 12, 12 + len(key)) in {s[:3] for s in find_spans(f"he auth key {key} works", novelty)}
                for key in keys)
    assert found >= 190
    words = "river table light message winter letter update school window market".split()
    names = [rng.choice("_-").join(rng.choices(words, k=3)) for _ in range(200)]
    assert sum(bool(find_spans(f"the auth key {name} works", novelty)) for name in names) <= 10

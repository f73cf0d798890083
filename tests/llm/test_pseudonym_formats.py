"""Pseudonyms of values that are written in several ways. All values are made up."""

from __future__ import annotations

import re

import pytest

from tractml.llm.pii import Permutation, pseudonymized

PERMUTE = Permutation(b"key made up for this test")


def test_one_phone_number_has_one_pseudonym():
    forms = ["+1 415-555-0100", "+1 415 555 0100", "+14155550100", "+1 (415) 555-0100", "(415) 555-0100", "415.555.0100"]
    found = [pseudonymized(f"call {x} now", PERMUTE)[0] for x in forms]
    digits = {re.sub("[^0-9]", "", x)[-10:] for x in found}
    assert len(digits) == 1 and digits != {"4155550100"}
    for form, text in zip(forms, found):
        assert re.sub("[0-9]", "0", text) == re.sub("[0-9]", "0", f"call {form} now")


@pytest.mark.parametrize("day", ["31/12/1999", "3/14/1985", "03/14/1985", "1.5.1990", "01.05.1990", "2001-02-03", "2001-2-13",
                                 "29.2.2000", "13/1/2020", "9/9/1999", "+49 30 123456", "(415) 555-0100"])
def test_formats_are_replaced_and_lead_back(day):
    text, found = pseudonymized(f"on {day}, at last", PERMUTE)
    assert [x[:2] for x in found] == [(3, 3 + len(day))] and day not in text
    assert pseudonymized(text, PERMUTE, back=True)[0] == f"on {day}, at last"

import pytest

from geotrends.llm.personal_data import find_spans


# Made-up numbers for the test.
@pytest.mark.parametrize("number", ["oh 2 0 7 9 4 6 0 0 1 2", "five five five 123 4567", "five five five one two three four five six seven"])
def test_numbers_in_words_and_numerals(number):
    text = f"Call {number}, please."
    assert find_spans(text)[1] == [("phone", 5, 5 + len(number))]


def test_few_digits_in_words_are_no_number():
    assert find_spans("one or two, three 12 times")[1] == []

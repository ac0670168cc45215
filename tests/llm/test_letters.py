"""Which parts of a text speak for its language."""

from sharesync.llm import languages


def test_numbers_of_any_script_are_no_letters():
    assert languages.presence("\u00bd \u00b2 \u2460 \u2167 7 _ !") is None
    assert languages.presence("") is None


def test_long_texts_have_the_same_ngrams_in_steps(monkeypatch):
    text = "The river runs past 12 old mills, where people once ground corn. " * 3
    whole = languages.presence(text)
    monkeypatch.setattr(languages, "STEP", 7)
    assert (languages.presence(text) == whole).all()

import pyarrow as pa

from omzet.llm import hidden_markov


def test_tokens_of_odd_texts():
    # Made-up texts: all ASCII white space, other separators that belong to a word, capitals, nothing at all.
    texts = ["", None, "  A\x0bB\x1cc \x85É x\n\n", " \t", "Zz\r\nq\x0czz", "a"]
    words, tokens, sizes = hidden_markov._tokens(pa.array(texts))
    found, at = [], 0
    for n in sizes:
        found.append([words[i].decode() for i in tokens[at : at + n]])
        at += n
    assert found == [["\n"], ["\n"], ["a", "b\x1cc", "\x85É", "x", "\n"], ["\n"], ["zz", "q", "zz", "\n"], ["a", "\n"]]

"""Extract text from the tracker's rich text format: JSON paragraphs, each a list of nodes."""

from effortbook.functions.json_values import Json


def extract_node_text(document: Json, paragraph_index: int, node_index: int) -> str:
    """Build an expression for the text of one node, or null if it is missing."""
    return document["content"][paragraph_index]["content"][node_index]["text"].text


def extract_node_texts(document: Json) -> str:
    """Build an expression for an array of node texts per paragraph, with null for missing text."""
    return document["content"].each(
        lambda paragraph: paragraph["content"].each(lambda node: node["text"].text)
    )

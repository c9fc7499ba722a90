"""Brute-force, single-machine reference implementations of the distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from tests.support import read_parquet_records


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node


def reference_pagerank(weights: dict[tuple[Hashable, Hashable], int]) -> list[tuple]:
    """Solve PageRank as a linear system and return (node, degree, total weight, score) tuples."""
    nodes = sorted({node for edge in weights for node in edge})
    if not nodes:
        return []
    matrix = np.array(
        [
            [weights.get((a, b), 0) + weights.get((b, a), 0) for a in nodes]
            for b in nodes
        ]
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(
        zip(
            nodes, (matrix > 0).sum(0).tolist(), matrix.sum(0).tolist(), scores.tolist()
        )
    )


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("page")]
        self.text_node = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.text_node = None
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        self.text_node = None
        if depths := [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.text_node = None

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            if self.text_node is None:
                self.text_node = SubElement(self.path[-1], "text")
            self.text_node.text = (self.text_node.text or "") + data


def reference_job_cards(html: str) -> list[dict]:
    """Extract job cards from a job board page using the standard library's HTML parser."""
    page = _HtmlTreeBuilder(html).path[0]

    def find_by_class(root: Element, tag: str, class_name: str) -> list[Element]:
        return [
            element
            for element in root.findall(f".//{tag}")
            if class_name in element.get("class", "").split()
        ]

    result_items = {
        child
        for container in find_by_class(page, "div", "jobsearch-ResultsList")
        for child in container
    }
    title_links = {
        link
        for heading in find_by_class(page, "h2", "jobTitle")
        for link in heading.iter("a")
    }
    cards = []
    for card in find_by_class(page, "div", "job_seen_beacon") or [
        div for div in page.iter("div") if div in result_items
    ]:
        matches = {
            "job_title": [link for link in card.iter("a") if link in title_links]
            or card.findall(".//a[@data-jk]"),
            "company": find_by_class(card, "span", "css-63koeb")
            or card.findall(".//*[@data-testid='company-name']"),
            "location": find_by_class(card, "div", "css-1p0sjhy")
            or card.findall(".//*[@data-testid='text-location']"),
            "salary_text": find_by_class(card, "div", "salary-snippet-container")
            or card.findall(".//*[@data-testid='attribute_snippet_testid']"),
            "description": find_by_class(card, "div", "css-9446fg")
            or card.findall(".//ul"),
        }
        fields = {
            name: "".join(map(str.strip, elements[0].itertext()))
            for name, elements in matches.items()
            if elements
        }
        cards.append(
            fields
            | (
                {"href": matches["job_title"][0].get("href")}
                if matches["job_title"]
                else {}
            )
        )
    return cards


def read_skills_by_job(data_dir: str) -> dict[int, set[str]]:
    """Map each job id to its skill names, ignoring skill ids missing from ``dim_skills``."""
    names_by_id = {
        skill["skill_id"]: skill["skill_name"]
        for skill in read_parquet_records(data_dir, "dim_skills")
    }
    skills_by_job = defaultdict(set)
    for job_skill in read_parquet_records(data_dir, "job_skills"):
        if job_skill["skill_id"] in names_by_id:
            skills_by_job[job_skill["job_id"]].add(names_by_id[job_skill["skill_id"]])
    return skills_by_job


def read_jobs_by_skill(data_dir: str) -> dict[str, list[dict]]:
    """Group the ``fact_jobs`` records by skill name."""
    skills_by_job = read_skills_by_job(data_dir)
    jobs_by_skill = defaultdict(list)
    for job in read_parquet_records(data_dir, "fact_jobs"):
        for skill_name in skills_by_job[job["job_id"]]:
            jobs_by_skill[skill_name].append(job)
    return jobs_by_skill

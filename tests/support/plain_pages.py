"""Reference implementation of collection that parses one page at a time with the standard library HTML parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

CARD_MARKER = "company-jobs-preview-card_companyJobsContainer"


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def css(self):
        return self.attributes.get("class") or ""

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def first(self, predicate):
        return next(filter(predicate, self.descendants()), None)

    def raw_text(self):
        inner_text = "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )
        return (
            f" {inner_text} "
            if self.tag in ("br", "p", "li", "ul", "div")
            else inner_text
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.open.pop()

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def text(element):
    return element and " ".join(element.raw_text().split())


def extract_page_fields(html):
    page = parse_html(html)
    company = page.first(
        lambda e: e.css.startswith("company-details_companyDetailsContainer")
    )
    details_row = page.first(lambda e: e.css.startswith("company-details_detailsRow"))
    spans = (
        [text(e) for e in details_row.descendants() if e.tag == "span"]
        if details_row
        else []
    )
    description_classes = (
        "job-details-about_plainTextDescription",
        "job-details-about_showAll",
    )
    fields = {
        "job_title": text(page.first(lambda e: e.tag == "h1")),
        "subheader": text(
            page.first(
                lambda e: e.tag == "p" and "job-details-header_detailsRow" in e.css
            )
        ),
        "salary": text(
            page.first(
                lambda e: "job-details-header_compensationRow__xsXnC" in e.css.split()
            )
        ),
        "job_description": text(
            page.first(
                lambda e: e.tag == "div"
                and any(name in e.css for name in description_classes)
            )
        ),
        "company_description": company and text(company.first(lambda e: e.tag == "p")),
        **dict(
            zip(
                ("headquarter", "company_size", "revenue", "ownership"),
                spans + [None] * 4,
            )
        ),
    }
    has_required_fields = None not in (
        fields["job_title"],
        fields["company_description"],
        details_row,
    )
    return fields | {
        "usable": has_required_fields and "·" in (fields["subheader"] or "")
    }


def extract_header_fields(fields):
    def find_first_keyword(keywords, field_name):
        return next(
            (
                keyword
                for keyword in keywords.split()
                if keyword in fields[field_name].lower()
            ),
            None,
        )

    company, post_date, *locations = fields["subheader"].split("·")
    return {
        "seniority_level": find_first_keyword(
            "sr senior jr junior mid-level intern", "job_title"
        ),
        "role": find_first_keyword("lead chief manager head", "job_title"),
        "status": find_first_keyword("hybrid remote on-site", "subheader"),
        "company": company.strip(),
        "post_date": post_date.strip(),
        "location": ".".join(locations).strip(),
    }


def deduplicate_and_sort_pages(pages):
    return sorted(
        {page["page_id"]: page for page in pages}.values(),
        key=lambda p: (p["fetched_at"], p["page_id"]),
    )


def parse_fetches(job_pages):
    """Return deduplicated fetches, oldest first, with parsed page fields and, for usable pages, header fields."""
    fetches = [
        page | extract_page_fields(page["html"])
        for page in deduplicate_and_sort_pages(job_pages)
    ]
    return [
        fetch | extract_header_fields(fetch) if fetch["usable"] else fetch
        for fetch in fetches
    ]


def find_job_cards(page):
    return [
        element
        for element in parse_html(page["html"]).descendants()
        if CARD_MARKER in element.css
    ]


def links(page):
    regular_cards = (
        card
        for card in find_job_cards(page)
        if card.css.startswith(CARD_MARKER) and not card.css.endswith("_mcTYr")
    )
    anchors = filter(
        None, (card.first(lambda e: e.tag == "a") for card in regular_cards)
    )
    return {
        urljoin(page["url"], anchor.attributes["href"])
        for anchor in anchors
        if anchor.attributes.get("href")
    }


def replay_crawls(listing_pages, page_limit=500):
    """Return the number of pages read, the stop reason and each link's first page number for each crawl."""
    latest_pages = {
        (page["crawl_id"], page["page_no"]): page
        for page in deduplicate_and_sort_pages(listing_pages)
    }

    def replay_crawl(crawl_id):
        first_page_by_url = {}
        for pages_read in range(page_limit):
            page = latest_pages.get((crawl_id, pages_read + 1))
            if page is None:
                return pages_read, "absent", first_page_by_url
            if page["http_status"] != 200:
                return pages_read, "bad_status", first_page_by_url
            if not find_job_cards(page):
                return pages_read, "no_cards", first_page_by_url
            first_page_by_url = (
                dict.fromkeys(links(page), pages_read + 1) | first_page_by_url
            )
        return page_limit, "limit", first_page_by_url

    return {
        crawl_id: replay_crawl(crawl_id)
        for crawl_id in {crawl_id for crawl_id, _ in latest_pages}
    }

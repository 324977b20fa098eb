"""Edge-case rows to append to the sample tables. All pages, files and texts, including malformed ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta

from postlens.schemas import CLEANED_COLUMNS, MODEL_INPUTS

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
BOLD_A = "\N{MATHEMATICAL BOLD SMALL A}"
START = datetime(2025, 3, 1, 23, 59, 59)

SKILL_TEXTS = [
    *(
        None,
        "",
        " ",
        "[]",
        "[ ]",
        "[,]",
        "python",
        "Python, SQL ,, R",
        "['python'",
        "'python']",
        "('python',)",
    ),
    *(
        "['python',]",
        "['python',,]",
        " [ 'Python' , \"SQL\" ] ",
        "['a' 'b']",
        "['a',\n'b']",
        "['a']\n",
        "[['a']]",
    ),
    *(
        "[1, -2.5, 1e3, .5, None, 'r']",
        "[none]",
        "[True]",
        "['', ' ', 'other']",
        "['sql', 'SQL', ' sql']",
    ),
    *(
        r"['it\'s', 'back\\', '\N\ew']",
        '["master\'s", \'"x", [y]\']',
        "['two\nlines']",
        r"['open\']",
    ),
    *(
        f"['{NBSP}Deep Learning{WIDE_SPACE}', 'ÉTUDE', '機械学習']",
        "[__import__('os')]",
        "['${x}', 'a`b']",
    ),
    str([f"skill {index % 70}" for index in range(20_000)]),
]
RAW_VALUES = {
    "job_title": [
        None,
        "",
        " padded ",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\n",
        "Public",
        "#1",
        '""',
    ],
    "seniority_level": [None, "", "junior", "senior", "Senior", "only once"],
    "status": [None, "", "hybrid", "Remote", "on-site"],
    "company": [None, "€ Corp", "O'Neil", "null", "\t"],
    "location": [
        *(
            None,
            "",
            " ",
            ".",
            "..",
            ",",
            "On-site",
            " Hybrid . x",
            "Town, Hybrid",
            "Fully Remote",
            "A. B. C",
        ),
        *(
            f"Oddton{NBSP}.{NBSP}HYBRID",
            "x . remote . hybrid",
            "Greater Oddton Area",
            "Twice Oddton",
            "Oddton;",
        ),
        *(
            "Oddton (North)",
            "(Oddton)",
            "Multi-Location Oddton",
            "x, it's ${a}\\",
            f"y{WIDE_SPACE}Farville",
        ),
    ],
    "post_date": [
        *(
            None,
            "",
            "an hour ago",
            "Hours",
            "a day ago",
            "A month ago",
            "a year ago",
            "twelve months ago",
            "yesterday",
        ),
        *(
            "13 months ago",
            "360 days ago",
            "361 days ago",
            "30+ days ago",
            "3 weeks ago",
            "fourteen days ago",
        ),
        *(
            f"{NBSP}7{NBSP}DAYS",
            "999999 years ago",
            "1234567 days ago",
            "2 years 3 days",
            "٣ days ago",
            "5days",
        ),
    ],
    "headquarter": [
        None,
        "",
        "Oddton, XB",
        " Oddton ",
        "St. Oddton",
        "A.B., US",
        "Twice (old), US",
        "x Farville, US",
    ],
    "industry": [None, "", "Retail ", "nan"],
    "ownership": [None, None, "Public", "Trust", "", "77", "€1M"],
    "company_size": [
        None,
        "",
        "1,234",
        f" 12{NBSP}",
        "51-200",
        "1.5",
        "€12M",
        "€5K",
        "Trust",
        "trust",
        "77",
        "9" * 30,
    ],
    "revenue": [
        *(
            None,
            "€4.20B",
            "€ 1.5M",
            "€1.5b",
            "€1,220M",
            "€.5B",
            "€5.",
            "€1e3",
            "€-3M",
            "€3 M",
            "€",
            "€NaN",
            "3M",
        ),
        *("Private", "Trust", "€1M", "€2d", "7€"),
    ],
    "salary": [
        *(
            None,
            "",
            "€100,000",
            "€100,000\n",
            " €100",
            "€90K",
            "from €90,000",
            "€90.000",
            "€120 - €90",
            "€, - €5",
        ),
        *(
            "€1.2.3 - €4",
            "€1 – €2",
            "€1 -  €2",
            "pay €1 - €2 - €3.",
            "$1 - $2",
            "€5 or €6 - €7",
            "€.",
            "€0",
        ),
    ],
    "skills": SKILL_TEXTS,
}
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -5.0,
    0.5,
    50_000.0,
    50_000.0,
    99_999.5,
    250_000.0,
]
CLEANED_VALUES = {
    "job_title": [None, "", "data analyst", "Data Analyst"],
    "seniority_level": [None, "", "junior", "midlevel", "senior", "lead", "Lead"],
    "status": [None, "on-site", "remote", "Remote", "nan"],
    "company": [None, "", "Odd Works"],
    "location": [
        None,
        "",
        "nan",
        "United States",
        "United States",
        "Remote",
        "zzz",
        "Ö_x",
        BOLD_A,
        "\N{WAVE DASH}",
    ],
    "headquarter": [None, "Europe", "it's ${a}\\"],
    "industry": [None, "Software", "Software ", "a.b`c"],
    "ownership": [None, "", "Public"],
    "skills": SKILL_TEXTS,
    **dict.fromkeys(
        ("company_size", "revenue", "min_salary", "max_salary", "mean_salary"), AMOUNTS
    ),
}


def _generate_mixed_rows(values_by_column, key_column, n_rows, seed):
    """Generate ``n_rows`` rows covering the listed values, shuffling each column independently."""
    rng = random.Random(seed)
    columns = {
        name: rng.sample((values * n_rows)[:n_rows], n_rows)
        for name, values in values_by_column.items()
    }
    return [
        {
            key_column: -1 - index,
            **{name: column[index] for name, column in columns.items()},
        }
        for index in range(n_rows)
    ]


def _build_requests():
    inputs = {name: CLEANED_VALUES[name] for name in MODEL_INPUTS}
    non_null_inputs = {
        name: [value for value in values if value is not None]
        for name, values in inputs.items()
    }
    rows = _generate_mixed_rows(inputs, "request_id", 40, 4) + _generate_mixed_rows(
        non_null_inputs | {"industry": ["Unheard of"]}, "request_id", 90, 5
    )
    rows = [
        row | {"request_id": -index, "requested_at": START + timedelta(hours=index)}
        for index, row in enumerate(rows)
    ]
    return rows + rows[::3] + rows[50:51] * 150


def _build_log_entries(sample_case_ids=range(9_000_000_001, 9_000_000_030)):
    log_predictions = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        800.0,
        0.0,
        -1.0,
        11.0,
        11.5,
    ]
    values = {
        "actual": AMOUNTS,
        "log_prediction": log_predictions,
        "location": [None, "", "Asia"],
    }
    rows = [
        row | {"run_name": "odd/run: 1"}
        for row in _generate_mixed_rows(values, "case_id", 99, 6)
    ]
    constant_predictions = {
        "odd/run: 1": 11.0,
        "perfect": math.log1p(70_000),
        "": 11.0,
        "é" * 300: 11.2,
    }
    for run, prediction in constant_predictions.items():
        rows += [
            {
                "run_name": run,
                "case_id": case_id,
                "actual": 7e4,
                "log_prediction": prediction,
            }
            for case_id in sample_case_ids
        ]
    rows = [
        row | {"scored_at": START + timedelta(minutes=30 * index)}
        for index, row in enumerate(rows)
    ]
    return rows + rows[::2]


CARD_CSS_CLASS = "company-jobs-preview-card_companyJobsContainer__x"
BOARD_URL = "https://odd.example/a/b/list?page=1#top"


def card(href, css=CARD_CSS_CLASS):
    return f'<div class="{css}"><div><img src="x"></div><a data-href="/no" href="{href}">Go</a></div>'


def build_listing_page(page_id, crawl_id, page_no, html, status=200, minutes=0):
    fetched_at = START + timedelta(minutes=minutes)
    page = {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "page_no": page_no,
        "url": BOARD_URL,
        "fetched_at": fetched_at,
    }
    return page | {"http_status": status, "html": html}


def build_job_html(
    title="<h1>Senior Analyst</h1>",
    subheader="Firm · a day ago · Oddton · Hybrid",
    salary='<div class="job-details-header_compensationRow__xsXnC">€50,000 - €60,000</div>',
    description="Python and SQL. 3+ years of experience.",
    facts="<span>Oddton, XB</span><span>1,200</span><span>€3M</span><span>Public</span>",
    about="<p>We run a bank.</p>",
):
    return (
        f'<html><body>{title}<p class="x job-details-header_detailsRow__y">{subheader}</p>{salary}'
        f'<div id="d" class="job-details-about_showAll__z">{description}</div>'
        f'<section class="company-details_companyDetailsContainer__q"><div class="company-details_detailsRow__w">'
        f"{facts}</div>{about}</section><footer><p>Footer</p><span>stray</span></footer></body></html>"
    )


def build_job_page(page_id, url, html, crawl_id=-1, minutes=0):
    fetched_at = START + timedelta(minutes=minutes)
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "url": url,
        "fetched_at": fetched_at,
        "html": html,
    }


JOB_HTMLS = [
    *(None, "", "not a page", "<h1>Gone</h1>", build_job_html()),
    *(
        build_job_html(title=title)
        for title in (
            "",
            "<h1></h1>",
            "<h10>No</h10><h1>Intern<b>ational</b> Head</h1>",
        )
    ),
    build_job_html(
        title='<!-- <h1>Old</h1> --><script>if(a<b){s="<h1>\'"}</script><style>h1>b{}</style><h1>Jr Lead</h1>'
    ),
    build_job_html(
        title='<i title="<h1>No</h1> <!--" lang="a>b<c"></i><h1 data-x="1>0">R&amp;D &amp;lt; &lt;b&gt;</h1>'
    ),
    build_job_html(
        title=f"<h1>\n a{NBSP}&nbsp;{WIDE_SPACE}b <b> </b> c<br>d<!-- -->e&quot;</h1>"
    ),
    *(
        build_job_html(subheader=text)
        for text in ("Firm", "·", "Firm · today", "A · b ·  · Remote, On-site ·", "")
    ),
    build_job_html(subheader="Firm · two years ago · Oddton"),
    build_job_html(salary=""),
    build_job_html(
        salary='<b class="job-details-header_compensationRow__xsXnCx">no</b>'
    ),
    build_job_html(
        salary='<b data-class="job-details-header_compensationRow__xsXnC">no</b>'
    ),
    build_job_html(
        salary='<img class="job-details-header_compensationRow__xsXnC">after'
    ),
    build_job_html(
        salary='<b hidden="" class="a\njob-details-header_compensationRow__xsXnC b">€1<b>0</b>0</b>0'
    ),
    build_job_html(
        description="<div>" * 60
        + "deep"
        + "</div>" * 60
        + "<div>a</div><div>b</div>end"
    ),
    build_job_html(
        description=f"NoSQL, r&amp;d, C++, MACHINE<br>learning; {BOLD_A}python python3 éjava _scala_"
    ),
    build_job_html(description="<p>word, word</p> " * 20_000 + "statistics"),
    build_job_html(description=""),
    *(
        build_job_html(facts=text)
        for text in (
            "",
            "<span>a<span>b</span>c</span><span></span>",
            "<span>1</span>" * 6,
        )
    ),
    *(
        build_job_html(about=text)
        for text in ("", "<pre>no</pre>", "<section><p></p></section><p>Second</p>")
    ),
]


def _build_job_pages():
    urls = [f"https://odd.example/jobs/{index}" for index in range(len(JOB_HTMLS))]
    pages = [
        build_job_page(-1 - index, url, html)
        for index, (url, html) in enumerate(zip(urls, JOB_HTMLS))
    ]
    retitled_html = build_job_html(title="<h1>Retitled</h1>", salary="")
    pages += [
        build_job_page(-100, "https://odd.example/spoiled", build_job_html()),
        build_job_page(-101, "https://odd.example/spoiled", None, minutes=5),
        build_job_page(-103, "https://odd.example/tied", build_job_html()),
        build_job_page(-102, "https://odd.example/tied", retitled_html),
        build_job_page(
            -104,
            "https://odd.example/tied",
            build_job_html(),
            crawl_id=-2,
            minutes=-3000,
        ),
    ]
    return pages + pages[4:5] * 40


def _build_listing_pages():
    hrefs = [
        "/spoiled",
        "/tied",
        "x",
        "./x/",
        "../../../x?a=1&amp;b=/../2",
        "?q",
        "#f",
        "//cdn.example/x",
        "..",
        "",
    ]
    hrefs += [
        "/X",
        "mailto:a@odd.example",
        "https://odd.example/tied",
        *(f"/jobs/{n}" for n in range(len(JOB_HTMLS))),
    ]
    edge_case_cards = [
        f'<div class="{CARD_CSS_CLASS}"><div>No link</div></div><a href="/outside">x</a>',
        f'<div class="{CARD_CSS_CLASS}"><a name="first">x</a><a href="/second">y</a></div>',
        f'<li class="{CARD_CSS_CLASS}"><abbr>x</abbr>{card("/nested", CARD_CSS_CLASS + " p__mcTYr")}</li>',
        f'<a class="{CARD_CSS_CLASS}" href="/itself">x</a>',
        f"<!-- {card('/comment')} --><script>'{card('/script')}'</script>",
        card("/promoted", CARD_CSS_CLASS + " p__mcTYr")
        + card("/teaser", "teaser " + CARD_CSS_CLASS),
    ]
    pages = [
        (-1, 1, "".join(map(card, hrefs)) + "".join(edge_case_cards)),
        (-1, 2, card("/promoted", CARD_CSS_CLASS + "_mcTYr")),
        (-1, 3, card("/tied") + card("/third")),
        (-1, 5, card("/after-gap")),
        (-2, 1, card("/replaced"), 200, -1),
        (-2, 1, card("/tied")),
        (-2, 2, card("/failed"), None),
        (-2, 3, card("/after-failure")),
        (-3, 1, f"<!-- {card('/comment')} -->"),
        (-4, 0, card("/page-zero")),
        (-5, 1, card("/lower-id")),
        (-5, 1, None),
        *((-6, page_no, card(f"/long/{page_no}")) for page_no in range(1, 503)),
    ]
    rows = [
        build_listing_page(index - len(pages), *page)
        for index, page in enumerate(pages)
    ]
    return rows + rows[:3]


def _build_posting_files():
    header = ",".join(CLEANED_COLUMNS)
    numbers = [
        "1",
        "-1.5",
        "+.5",
        "5.",
        "1e3",
        '"2"',
        "",
        "NaN",
        " 1",
        '"1,000"',
        "1e999",
        "inf",
        "1d",
        "0x1",
        ".",
    ]
    texts = [
        '"a,b"',
        '"a\r\n\r\nb"',
        '"say ""hi"""',
        '""',
        '""""',
        '"None"',
        " NA ",
        "a\\",
        'mid"dle',
        "n/a",
        "é",
    ]
    records = [f"t,s,s,c,l,h,i,o,{number},2,[],3,4,5" for number in numbers]
    records += [f"{text},s,s,c,l,h,i,o,1,2,{text},3,4,5" for text in texts]
    records += [
        "short",
        " ",
        ",",
        "," * 13,
        "," * 14,
        "short",
        '"' + "long, " * 20_000 + '"',
    ]
    contents = [
        *(
            None,
            "",
            "\n\r\n",
            BYTE_ORDER_MARK,
            header,
            header + "\r\n\n",
            header + "\n ",
            "a,b\n1,2",
        ),
        header + "\n" + "\n".join(records),
        BYTE_ORDER_MARK + "\r\n" + header + "\r\n\r\n" + "\r\n".join(records) + "\r\n",
        header + '\nfine\ncut,"off\nand,more',
        header.upper() + "\nx",
        header.replace(",status", ", status") + "\nx",
        ",".join(MODEL_INPUTS) + "\nx",
        '"two\nlines",'
        + ",".join(f'"{name}"' for name in reversed(CLEANED_COLUMNS))
        + ",mean_salary\nx,1,2,3,[]",
        "mean_salary," + header + "\n7,t,s,s,c,l,h,i,o,1,2,[],3,4,not a number",
    ]
    return [
        {"file_id": -index, "file_name": "odd.csv", "content": text}
        for index, text in enumerate(contents)
    ]


EDGE_CASE_ROWS = {
    "raw_postings": [
        *_generate_mixed_rows(RAW_VALUES, "posting_id", 400, 1),
        {"posting_id": -1000, "post_date": "a year ago", "ownership": "Only when old"},
        {"posting_id": -1001, "post_date": "a day ago", "revenue": "Only when old"},
    ],
    "postings": _generate_mixed_rows(CLEANED_VALUES, "posting_id", 90, 2),
    "holdout_postings": _generate_mixed_rows(
        CLEANED_VALUES | {"ownership": [None, "Unheard of"]}, "posting_id", 90, 3
    ),
    "salary_requests": _build_requests(),
    "prediction_log": _build_log_entries(),
    "job_pages": _build_job_pages(),
    "listing_pages": _build_listing_pages(),
    "posting_files": _build_posting_files(),
    "place_countries": [
        {"entry_no": 9_002, "place": "Twice", "country": "Japan"},
        {"entry_no": 9_001, "place": "Twice", "country": "Spain"},
        {"entry_no": 9_003, "place": "Oddton", "country": "Canada"},
        {"entry_no": 9_004, "place": "Farville", "country": "Nowhere Land"},
        {"entry_no": 9_005, "place": "it's ${a}\\", "country": "Peru"},
    ],
}

import textwrap

import pytest

from tenderloom.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    collect_sorted_rows,
)

# Written for these tests; none of these sentences appears in the training examples.
LICENSE_NOTICES = [
    ("MIT", "This library is made available under the MIT license (see COPYING)."),
    (
        "MIT",
        "Copyright 2031 Someone. All rights reserved. Shared under the MIT License.",
    ),
    ("MIT", "# SPDX-License-Identifier: MIT"),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise',
    ),
    (
        "BSD",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    ("ISC", "Everything here comes under the ISC license."),
    (
        "GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    ("LGPL", "The plug-in falls under the GNU Lesser General Public License v2.1."),
    ("AGPL", "OUR SERVER IS PUBLISHED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE"),
    ("MPL", "Offered under the Mozilla Public License 2.0"),
    ("CC-BY", "Photos are shared under CC BY 2.0."),
    (
        "CC-BY-SA",
        "Content is offered under a Creative Commons Attribution-ShareAlike 3.0 license.",
    ),
    ("CC-BY-ND", "Reprinted under CC BY-ND 3.0."),
    (
        "CC-BY-NC",
        f"{random_text(1, 300)} Slides under CC BY-NC 3.0. {random_text(2, 300)}",
    ),
    ("CC-BY-NC", "Maps come under CC BY-NC-SA 2.5."),
    (
        "CC-BY-NC",
        "Shared under the terms of the Creative Commons Attribution-NonCommercial-NoDerivatives licence",
    ),
    ("Apache", "Home page: example.org | License: Apache-2.0"),
    ("public-domain", "The data set is provided under CC0."),
    ("all-rights-reserved", "(c) 2031 Example Press. All Rights Reserved."),
]

NON_LICENSE_SENTENCES = [
    "He lost his license after driving under the influence.",
    "Researchers at MIT released a version of the report to the general public.",
    "All the tables were reserved, and the rights to the film were sold.",
    "Licensed under the Imaginary Software License, version 9.",
    "Provided under the terms of the supply agreement.",
    "The Apache helicopter flew under the bridge.",
]


@pytest.fixture(scope="module")
def model(spark):
    non_license_rows = [(id, f"of the {random_text(id, 9)} and a") for id in range(200)]
    return train_license_model(
        make_documents_df(spark, make_edge_case_rows() + non_license_rows)
    )


def test_classifies_unseen_notices_and_labels_other_text_unknown(
    spark, many_partitions, model
):
    cases = [*LICENSE_NOTICES, *(("unknown", text) for text in NON_LICENSE_SENTENCES)]
    rows = [
        (id, f"{random_text(id, 20)}\n{text}\n") for id, (_, text) in enumerate(cases)
    ]
    result = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, rows + make_edge_case_rows()), model),
        "doc_id",
        "license",
    )
    assert len(result) == len(rows + make_edge_case_rows())
    assert dict(result) == {id: "unknown" for id, _ in make_edge_case_rows()} | {
        id: name for id, (name, _) in enumerate(cases)
    }


def test_lists_notices_by_paragraph_and_confirms_only_template_matches(spark, model):
    text = f"{LICENSE_NOTICES[0][1]}\n\n{LICENSE_NOTICES[6][1]}.\nRedistribution and use in source and binary forms"
    result = scan_licenses(
        make_documents_df(spark, [(1, text), (2, text), (2, text)]), model
    ).collect()
    assert len(result) == 3 and all(
        row["notices"] == result[0]["notices"] for row in result
    )
    assert result[0]["licenses"] == ["GPL", "MIT"]
    notices = [
        (notice["paragraph"], notice["family"], notice["confirmed"])
        for notice in result[0]["notices"]
    ]
    assert notices == [(0, "MIT", True), (2, "GPL", True), (3, "BSD", False)]


def test_confirms_standard_license_texts_across_wrapped_comment_lines(spark, model):
    texts = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell.",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
        "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    }
    wrapped = [
        "\r\n".join(textwrap.wrap(text, 64, subsequent_indent=" * "))
        for text in texts.values()
    ]
    result_df = scan_licenses(make_documents_df(spark, enumerate(wrapped)), model)
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(enumerate(texts))


def test_trains_and_scans_on_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    assert scan_licenses(empty_df, train_license_model(empty_df)).collect() == []

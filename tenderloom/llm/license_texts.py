"""Standard text of common licenses, used as training data for the license classifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """A license family's titles (as written after "under"), SPDX identifiers and standard text excerpts."""

    name: str
    titles: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    """Build a Creative Commons family from (short name, full name) pairs, named after the first variant."""
    short_names = [short_name for short_name, _ in variants]
    titles = [
        f"{article}CC {short_name}"
        for short_name in short_names
        for article in ("", "the ")
    ]
    titles += [
        f"{article} Creative Commons {full_name}"
        for _, full_name in variants
        for article in ("a", "the")
    ]
    urls = tuple(
        f"creativecommons.org/licenses/{short_name.lower()}"
        for short_name in short_names
    )
    return LicenseFamily(
        f"CC-{short_names[0]}",
        tuple(titles),
        tuple(f"CC-{short_name}" for short_name in short_names),
        urls,
    )


def _build_gnu_family(short_name: str, full_name: str) -> LicenseFamily:
    passage = f"You should have received a copy of the GNU {full_name}"
    titles = (
        f"the GNU {full_name}",
        f"the GNU {short_name}",
        f"the {short_name}",
        f"{short_name}v3",
    )
    return LicenseFamily(short_name, titles, (short_name,), (passage,))


# License names, SPDX identifiers and opening sentences, as published.
LICENSE_FAMILIES = (
    LicenseFamily(
        "MIT",
        (
            "the MIT License",
            "the MIT Licence",
            "an MIT-style license",
            "the Expat License",
        ),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    LicenseFamily(
        "Apache",
        (
            "the Apache License",
            "the Apache Software License",
            "Apache 2.0",
            "the Apache 2.0 license",
        ),
        ("Apache",),
        (
            "www.apache.org/licenses/LICENSE-2.0",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        ),
    ),
    LicenseFamily(
        "BSD",
        (
            "the BSD License",
            "a BSD-style license",
            "the BSD 3-Clause License",
            "the BSD 2-Clause License",
        ),
        ("BSD",),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
        ),
    ),
    LicenseFamily(
        "ISC",
        ("the ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    _build_gnu_family("GPL", "General Public License"),
    _build_gnu_family("LGPL", "Lesser General Public License"),
    _build_gnu_family("AGPL", "Affero General Public License"),
    LicenseFamily(
        "MPL",
        ("the Mozilla Public License", "the MPL"),
        ("MPL",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    _build_creative_commons_family(("BY", "Attribution")),
    _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    LicenseFamily(
        "public-domain",
        ("CC0", "the CC0", "the Unlicense"),
        ("CC0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "is dedicated to the public domain",
        ),
    ),
    LicenseFamily(
        "all-rights-reserved",
        passages=(
            "All rights reserved",
            "No part of this publication may be reproduced",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        ),
    ),
)

# Phrases that precede and follow the license title in a notice.
NOTICE_PREFIXES = (
    "Licensed",
    "Released",
    "This work is licensed",
    "This program is distributed",
    "The text is available",
)
NOTICE_CONNECTIVES = ("under", "under the terms of", "governed by")
NOTICE_SUFFIXES = (
    "",
    ", Version 2.0",
    ", version 3",
    "4.0",
    "4.0 International License",
    "as published by the Free Software Foundation, either version 2 or any later version",
    ". See the LICENSE file for details",
    ". Copyright 2020 The Authors. All rights reserved",
)

# Sentences that share vocabulary with license notices but do not declare a license from any known family.
HARD_NEGATIVES = (
    "She renewed her driving license under the new rules",
    "The restaurant is licensed to sell wine to the general public",
    "The study was carried out at MIT and released under embargo",
    "The Apache server was upgraded to version 2.0",
    "The gnu is an antelope that lives under the African sun",
    "All seats are reserved and human rights apply to all",
    "The rights of the general public are protected under the law",
    "The House of Commons praised the creative industries",
    "Permission was granted to copy the report free of charge",
    "This work is licensed under a separate written agreement",
    "Released under the terms of the Example Community License",
    "Licensed under the Example Public License, version 3",
    "The domain name is available to the public",
    "Use of this site is governed by the terms of service",
    "Attribution of the painting is subject to debate",
    "SPDX-License-Identifier: LicenseRef-Example",
)

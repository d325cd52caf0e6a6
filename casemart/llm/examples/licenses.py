"""Common license notice templates and labelled training paragraphs generated from them."""

import random

from pyspark.sql import DataFrame, SparkSession

from casemart.llm.examples import COMMON_WORDS
from casemart.llm.frames import literal_table

# License names as they appear in notices, keyed by family.
_LICENSE_NAMES = {
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 licence",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause licence",
        "a BSD-style license",
    ),
    "MIT": ("the MIT License", "the MIT licence", "MIT"),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL-2.0"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public Licence, version 2",
        "the GNU GPL v3",
        "GPL-2.0",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU LGPL",
        "LGPL-2.1",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPL-3.0",
    ),
    "CC-BY": ("a Creative Commons Attribution 4.0 International License", "CC BY 4.0"),
    "CC-BY-SA": ("the Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0"),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# Notice format strings, each with a placeholder for the license name.
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "Distributed under the terms of {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

# Opening sentences or standard headers of the licenses, keyed by family.
_STANDARD_TEXTS = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {variant} Public License as published by the Free Software Foundation",
        )
        for family, variant in (
            ("GPL", "General"),
            ("LGPL", "Lesser General"),
            ("AGPL", "Affero General"),
        )
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Paragraphs that share vocabulary with license notices but grant none of these licenses.
_HARD_NEGATIVES = (
    "She studied at MIT and was released from her contract under the new rules.",
    "The Apache web server, version 2.4, is running on this machine.",
    "You need a driving license, and all drivers under the age of 21 pay more.",
    "The general public is invited to the opening of the creative arts centre.",
    "All seats are reserved, and the rights of passengers are listed in the terms.",
    "This work is carried out by a licensed electrician.",
    "The GNU compiler and the Mozilla browser also run on BSD.",
    "The domain is public, and the source code of this program is in the file.",
    "Send the report by mail with a cc to the office in Raleigh, NC.",
    "Permission is granted to park free of charge for 2 or 3 hours.",
)


def license_templates() -> dict[str, list[str]]:
    """Return the common notice texts for each license family."""
    return {
        family: [
            *(
                fmt.format(name)
                for name in _LICENSE_NAMES.get(family, ())
                for fmt in _NOTICE_FORMATS
            ),
            *_STANDARD_TEXTS.get(family, ()),
        ]
        for family in {**_LICENSE_NAMES, **_STANDARD_TEXTS}
    }


def labelled_paragraphs(
    spark: SparkSession, per_family: int = 120, seed: int = 0
) -> DataFrame:
    """Generate (`text`, `family`) rows. `family` is null for plain prose and unlisted licenses."""
    rng = random.Random(seed)

    def sample_filler(max_words: int) -> list[str]:
        return rng.choices(COMMON_WORDS, k=rng.choice((0, rng.randint(1, max_words))))

    def augment(text: str) -> str:
        # Drop only lowercase words, since names and version numbers distinguish the families.
        words = [
            word for word in text.split() if not word.islower() or rng.random() > 0.08
        ]
        return " ".join([*sample_filler(6), *words, *sample_filler(6)])

    def generate_negative() -> str:
        unlisted_notice = rng.choice(_NOTICE_FORMATS).format(
            f"the {rng.choice(COMMON_WORDS)} license"
        )
        shuffled = " ".join(
            rng.sample(" ".join(_HARD_NEGATIVES).split(), rng.randint(1, 30))
        )
        return augment(
            rng.choice((unlisted_notice, shuffled, rng.choice(_HARD_NEGATIVES), ""))
        )

    rows = [
        (augment(templates[i % len(templates)]), family)
        for family, templates in license_templates().items()
        for i in range(per_family)
    ]
    rows += [(generate_negative(), None) for _ in range(8 * per_family)]
    return literal_table(spark, rows, "text string, family string")

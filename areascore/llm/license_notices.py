"""Training data for the licence classifier: common names and opening clauses of public licences."""

from __future__ import annotations

UNKNOWN = "unknown"
NO_LICENSE = "none"

# Sentence templates commonly used to declare a licence.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under the {} license.",
    "This work is licensed under the {}.",
    "The text is available under a {} licence.",
    "Distributed under the terms of the {}.",
    "SPDX-License-Identifier: {}",
)

# Licence names by family. The UNKNOWN entries provide training examples for licences outside the named families.
_LICENSE_NAMES = {
    "mit": ("MIT", "MIT License", "Expat License"),
    "apache": ("Apache-2.0", "Apache License, Version 2.0", "Apache Software License"),
    "bsd": ("BSD", "BSD-2-Clause", "BSD 3-Clause License", "New BSD License"),
    "gpl": (
        "GPL-2.0",
        "GNU GPL v3",
        "GPLv3",
        "GNU General Public License",
        "GNU General Public License, version 3",
    ),
    "lgpl": (
        *("LGPL-2.1", "GNU LGPL v3"),
        *(
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
        ),
    ),
    "agpl": (
        *("AGPL-3.0", "GNU AGPL v3"),
        *(
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
        ),
    ),
    "mpl": ("MPL-2.0", "Mozilla Public License", "Mozilla Public License, version 2.0"),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        *("CC BY-ND 4.0", "CC BY-ND 3.0"),
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-nc": (
        *("CC BY-NC 4.0", "CC BY-NC 3.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"),
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0",
        "Unlicense",
        "Creative Commons Zero",
        "Public Domain Dedication",
    ),
    UNKNOWN: (
        *(
            "Artistic License 2.0",
            "Boost Software License",
            "Eclipse Public License, version 1.0",
            "EUPL-1.2",
        ),
        *(
            "GNU Free Documentation License",
            "Open Font License",
            "Open Government Licence 3.0",
            "Zlib",
        ),
    ),
}

# Full paragraphs: standard licence clauses, other legal terms, and hard negatives that use the same vocabulary.
_LICENSE_PARAGRAPHS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "The above copyright notice and this permission notice shall be included in all copies.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0; "
        "you may not use this file except in compliance with the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions.",
    ),
    "gpl": (
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ),
    "lgpl": (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ),
    "agpl": (
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This text is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright 2020. All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "All rights reserved worldwide.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
    ),
    UNKNOWN: (
        "Use of this material is governed by the end user license agreement.",
        "See the LICENSE file for the terms under which this work is distributed.",
    ),
    NO_LICENSE: (
        "She studied physics at MIT and later moved to Boston.",
        "The Apache web server was released in a new version.",
        "He lost his driving license and had to walk to work.",
        "The museum is open to the general public, and all seats are reserved.",
        "The court ruled that human rights apply to all people.",
        "The album was released under a new name.",
        "Version 2.0 of the software is available free of charge.",
        "Only licensed doctors may work under these terms.",
        "The gnu is distributed across the plains of Africa.",
        "The House of Commons debated creative writing in public schools.",
        "Mit dem Zug ist die Stadt in 3 Stunden erreichbar.",
        "Copy this file to the source folder and modify the text.",
    ),
}


def labelled_notices() -> list[dict[str, str]]:
    """Return training records of ``family`` and ``text``.

    A single word is not a notice, so each word of the templated notices is also included as a negative example.
    """
    templated = [
        (family, template.format(name))
        for family, names in _LICENSE_NAMES.items()
        for name in names
        for template in _NOTICE_TEMPLATES
    ]
    paragraphs = [
        (family, text)
        for family, texts in _LICENSE_PARAGRAPHS.items()
        for text in texts
    ]
    single_words = sorted(
        {
            word.strip(".,:")
            for _, text in templated
            for word in text.lower().replace("-", " ").split()
        }
    )
    examples = [*templated, *paragraphs, *((NO_LICENSE, word) for word in single_words)]
    return [{"family": family, "text": text} for family, text in examples]

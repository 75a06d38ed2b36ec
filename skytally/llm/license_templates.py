"""Licence declaration templates, built from public licence names and their standard notices."""

from __future__ import annotations

# A plain "all rights reserved" notice. Many licence notices start with one, so any other family takes precedence.
PROPRIETARY = "proprietary"

# Format strings for one-sentence licence declarations.
NOTICE_FORMATS = (
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "Available under the {}",
    "Published under a {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Names and aliases for each licence family.
LICENSE_NAMES = {
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ),
    "mit": ("MIT License", "MIT", "Expat License"),
    "bsd": (
        "BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "3-clause BSD License",
        "BSD-style license",
    ),
    "isc": ("ISC License", "ISC"),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPLv3",
    ),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
    "epl": ("Eclipse Public License", "EPL-2.0"),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ),
    "cc-by-sa": ("CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "CC0",
        "Unlicense",
        "Public Domain Dedication",
    ),
}

# Sentences from the standard notices.
NOTICES = {
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    **{
        family: (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            "published by the Free Software Foundation, either version 3 of the License, or any later version.",
            f"You should have received a copy of the {name} along with this program.",
        )
        for family, (name, *_) in LICENSE_NAMES.items()
        if family.endswith("gpl")
    },
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "Released into the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
}

# Sentences that share vocabulary with the templates but declare none of these licences.
HARD_NEGATIVES = (
    "The pilot had no license and was released under caution.",
    "Researchers at MIT released a study of public software.",
    "The Apache helicopter was built under license.",
    "The Apache server is available in version 2.",
    "The museum is available to the general public free of charge.",
    "All people have rights, and all seats are reserved.",
    "Licensed under the terms of the Gambling Act.",
    "This work is licensed under the Open Font License, Version 1.1.",
    "Released under the Artistic License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the European Union Public Licence.",
    "SPDX-License-Identifier: Zlib",
    "The documents are not yet in the public eye, nor is the domain.",
    "Permission was granted to use the hall without a fee.",
    "Mozilla published a report about the eclipse.",
    "A gnu is a lesser known antelope.",
    "Please cc me on all copies of the creative brief.",
    "BSD is a family of operating systems.",
)


def templates() -> dict[str, list[str]]:
    """Return all templates, keyed by licence family."""
    return {
        family: [
            fmt.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for fmt in NOTICE_FORMATS
        ]
        + [*NOTICES.get(family, ())]
        for family in LICENSE_NAMES | NOTICES
    }

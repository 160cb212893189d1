"""Names and standard notices of license families, used to train the paragraph classifier."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family's names, as they appear within a sentence, and its standard notice paragraphs."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


LICENSE_FAMILIES = {
    "AGPL": LicenseFamily(
        ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0", "AGPLv3")
    ),
    "Apache": LicenseFamily(
        ("the Apache License", "the Apache Software License", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
        ),
    ),
    "BSD": LicenseFamily(
        ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "the Creative Commons Attribution License",
            "Creative Commons Attribution 4.0",
            "CC BY",
        )
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "CC BY-NC",
            "CC BY-NC-ND",
            "CC BY-NC-SA",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        ("Creative Commons Attribution-NoDerivatives", "CC BY-ND")
    ),
    "CC-BY-SA": LicenseFamily(("Creative Commons Attribution-ShareAlike", "CC BY-SA")),
    "GPL": LicenseFamily(
        (
            "the GNU General Public License",
            "the GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "the GNU Lesser General Public License",
            "the GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        )
    ),
    "MIT": LicenseFamily(
        ("the MIT License", "an MIT-style license", "License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.',
        ),
    ),
    "MPL": LicenseFamily(
        ("the Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        ("a proprietary license",),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "Tous droits réservés.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Creative Commons Zero", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# Licenses outside the families above, used as training examples for the "unknown" class.
OTHER_LICENSE_NAMES = (
    "the Academic Free License",
    "the Artistic License",
    "the Boost Software License",
    "the Eclipse Public License",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the ISC License",
    "the Open Database License",
    "the zlib License",
)

# Format strings that take a license name, and the version suffixes that may follow the name.
NOTICE_FORMATS = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "This is free software: you can redistribute it and/or modify it under the terms of {} as published.",
)
VERSION_SUFFIXES = (
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", version 3",
    ", Version 2.0",
    " or any later one",
)

# Sentences that share vocabulary with license notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "A driving license is required for all drivers.",
    "All seats are reserved for members of the general public.",
    "Human rights apply to all.",
    "Permission to build was granted free of charge.",
    "She studied at MIT and works for Mozilla.",
    "The Apache server runs on GNU Linux and on BSD.",
    "The album was released under another name, in version 2.0.",
    "The commons are open to creative work by the public.",
    "The restaurant is licensed under local law.",
    "This software is distributed in source and binary packages.",
    "Wir kommen mit dem Zug und mit allen Rechten.",
)

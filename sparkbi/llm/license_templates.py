"""Text templates used to train the license classifier and confirm its predictions."""

# Common names and excerpts from published notices, keyed by license family.
TEMPLATES = {
    "AGPL": (
        "GNU Affero General Public License",
        "AGPL-3.0",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause",
        "BSD 2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "LGPL": (
        "GNU Lesser General Public License, version 3",
        "LGPL-2.1",
        "LGPL-3.0",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "MPL": (
        "Mozilla Public License",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "Dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Introductory phrases that can precede a license of any family.
TEMPLATE_PREFIXES = (
    "",
    "Licensed under the",
    "Released under the",
    "This work is licensed under a",
    "Distributed under the terms of the",
    "Copyright the authors.",
    "SPDX-License-Identifier:",
    "This program is free software: you can redistribute it and/or modify it under the terms of the",
)

# Synthetic sentences that use license vocabulary but are not license notices.
HARD_NEGATIVES = (
    "You need a license to drive on public roads.",
    "The park is open to the general public free of charge.",
    "We reserved a table and talked about human rights.",
    "She studied at MIT and wrote software for a library.",
    "Er kam mit dem Zug, mit einem Koffer und mit 2 Hunden.",
    "The Apache server runs version 2.4 of the program.",
    "A creative speech in the House of Commons drew international attribution.",
    "The gnu is a lesser known antelope.",
    "Please cc me on a copy of the documentation files.",
    "The match ended 4:0, after 3:0 and 2:1 in the following weeks.",
    "The source of the river may not be visited without permission.",
    "The prisoner was released under the following conditions.",
    "This clause of the license is subject to change.",
    "The domain is public, but the code is confidential.",
)

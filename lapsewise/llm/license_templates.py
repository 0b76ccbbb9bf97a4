"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text snippet that identifies the license ``label``. Multiple templates may share a label."""

    label: str
    text: str


# Name-only templates for four license families.
LICENSE_NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Additional license names and distinctive phrases from standard license notices.
LICENSE_NOTICE_TEMPLATES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "www.apache.org/licenses/LICENSE-2.0"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("boost", "Distributed under the Boost Software License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("epl", "Eclipse Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
    ),
)

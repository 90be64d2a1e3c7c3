"""Short notices of common licences, as their authors ask to place them in files.

Notices of related licences differ in a word or a number, so one of them finds the others
too; VERSIONS lists the licences that such a notice can turn out to name.
"""

TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License"],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0."],
}

#: Known versions of each licence that is named with one.
VERSIONS = {
    "GPL": ["2.0", "3.0"],
    "AGPL": ["3.0"],
    "LGPL": ["2.0", "2.1", "3.0"],
    "Apache": ["1.1", "2.0"],
    "MPL": ["1.1", "2.0"],
    "CC-BY": ["2.0", "2.5", "3.0", "4.0"],
    "CC-BY-SA": ["2.0", "2.5", "3.0", "4.0"],
    "CC-BY-NC": ["2.0", "2.5", "3.0", "4.0"],
    "CC-BY-ND": ["2.0", "2.5", "3.0", "4.0"],
    "CC-BY-NC-SA": ["2.0", "2.5", "3.0", "4.0"],
    "CC-BY-NC-ND": ["2.0", "2.5", "3.0", "4.0"],
}

#: Titles that stand alone on a line at the head of licence files.
TITLES = {
    "MIT": "MIT License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
}

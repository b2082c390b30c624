"""``python -m adlens <job> <paths…>``: run one report job from the command line."""

from adlens.plans.commands import main

main()

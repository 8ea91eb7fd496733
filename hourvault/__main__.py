from hourvault.cli import main

main()

from rentyield.cli import main

main()
